"""Training examples from conversations: every assistant turn with all that precedes it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn is START, the role, a line break, the text and END.
START, END = "<turn ", "\n</turn>\n"
_MARKER = r"\\*</?turn"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash before each string that could pass for a marker."""
    return F.regexp_replace(text, f"({_MARKER})", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\({_MARKER})", "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row for each assistant turn of ``conversations (conv_id, turn, role, text)``, its own training example.

    The model sees ``context``, all turns before the reply, and learns ``reply``.
    ``context_chars`` is the context's length; ``example`` counts from 1 in each
    conversation. Turns after the last reply make a closing row without a reply,
    whose context is the whole conversation. As each context repeats the earlier
    ones, the result grows with the square of a conversation's length.

    Turns are ordered by turn, then role and text, null first. Repeated rows are
    turns of their own. Null texts and roles count as empty; rows with a null
    conv_id form one conversation. Texts may hold anything, the markers included.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    is_reply = F.col("role") == "assistant"
    name = F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(START), name, F.lit(">\n"))
    pieces = turns.select(
        "conv_id", F.row_number().over(order).alias("place"),
        (F.coalesce(F.sum(is_reply.cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1).alias("example"),
        F.when(is_reply, head).otherwise(F.concat(head, escaped(F.col("text")), F.lit(END))).alias("piece"),
        F.when(is_reply, escaped(F.col("text"))).alias("reply"))
    context = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "piece"))), lambda x: x["piece"]), "")
    examples = pieces.groupBy("conv_id", "example").agg(context.alias("context"), F.max("reply").alias("reply"))
    before = Window.partitionBy("conv_id").orderBy("example").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.array_join(F.collect_list(F.concat("context", "reply", F.lit(END))).over(before), "")
    return examples.withColumn("context", F.concat(earlier, "context")).withColumn("context_chars", F.length("context").cast("bigint"))


def read_back(examples: DataFrame) -> DataFrame:
    """The conversations as their examples tell them: conv_id, formatted, turns (role, text), learned.

    ``learned`` is all text that the model learns, in order.
    """
    text = F.concat("context", F.coalesce(F.concat("reply", F.lit(END)), F.lit("")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by(text, "example").alias("formatted"), F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("parts"))
    learned = F.array_join(F.transform("parts", lambda x: unescaped(F.coalesce(x["reply"], F.lit("")))), "")

    def turn(x: Column) -> Column:
        line = F.substring_index(x, "\n", 1)
        name = F.regexp_extract(line, f"(?s)^{START}(.*)>$", 1)
        role = F.array_join(F.transform(F.split(name, r"\\\\"), lambda y: F.replace(y, F.lit("\\n"), F.lit("\n"))), "\\")
        return F.struct(role.alias("role"), unescaped(F.substr(x, F.length(line) + 2)).alias("text"))

    turns = F.transform(F.filter(F.split("formatted", END), lambda x: x != ""), turn)
    return (whole.select("conv_id", "formatted", learned.alias("learned"))
            .select("conv_id", "formatted", turns.alias("turns"), "learned"))


def digests(conversations: DataFrame) -> DataFrame:
    """Formats ``conversations``, reads the examples back and sums up each conversation."""
    told = read_back(reply_examples(conversations))
    turns = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return told.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
