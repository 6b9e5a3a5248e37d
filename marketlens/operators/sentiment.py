"""Review text analysis: cleaning, language detection and lexicon sentiment.

Each text is scored within its own row: its tokens are an array, and context rules
look at the entries before a token. So scoring needs no shuffle and no sort, and a
task holds one text at a time. The lexicon and the language word profiles, which
grow with a language's vocabulary and not with the reviews, reach every task as one
value, hashed by word.

Valence rules follow the lexicon-and-rule method of Hutto and Gilbert (2014):
boosters, dampeners and negators among the three preceding tokens, capitals,
a contrastive "but", and exclamation marks, normalized by s / sqrt(s^2 + 15).
The polarity route averages word polarities, halving and flipping those that
follow a negator, and averages their subjectivity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import as_column

# Context-rule weights of the valence method.
CAPS_BOOST = 0.733
BOOSTER_STEP = 0.293
NEGATION_FACTOR = -0.74
BEFORE_BUT_FACTOR = 0.5
AFTER_BUT_FACTOR = 1.5
EXCLAMATION_STEP = 0.292
MAX_EXCLAMATIONS = 4
NORMALIZATION_ALPHA = 15.0
PRECEDING_WINDOW = 3
ZERO_TOLERANCE = 1e-9

# Polarity route: a word right after a negator counts with this factor.
POLARITY_NEGATION_FACTOR = -0.5

# Slots that the words of a lookup table are hashed to.
WORD_SLOTS = 4096

# Label thresholds on the compound score.
POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05

SCORE_COLUMNS = ["compound", "positive", "neutral", "negative"]


def clean_review_text(c) -> Column:
    """Lower-case, drop links and e-mail addresses, collapse white space, keep word characters.

    The last step runs after collapsing, so double or edge spaces may remain.
    A missing text gives ''.
    """
    x = F.lower(F.coalesce(as_column(c), F.lit("")))
    x = F.regexp_replace(x, r"(?:http|www)\S+", "")
    x = F.regexp_replace(x, r"\S+@\S+", "")
    x = F.regexp_replace(x, r"(?U)\s+", " ")
    x = F.regexp_replace(x, r"^ | $", "")
    return F.regexp_replace(x, r"[^\p{L}\p{N}_ .,!?\-]", "")


def text_tokens(c) -> Column:
    """White-space separated tokens with non-letter, non-digit edges stripped; empties dropped."""
    pieces = F.split(as_column(c), r"(?U)\s+")
    stripped = F.transform(pieces, lambda t: F.regexp_replace(t, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    return F.filter(stripped, lambda t: t != "")


def sentiment_label(compound) -> Column:
    x = as_column(compound)
    return F.when(x >= POSITIVE_AT, "positive").when(x <= NEGATIVE_AT, "negative").otherwise("neutral")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once for each row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _total(values: Column) -> Column:
    """The sum of an array without its nulls, in order; 0 if there are none."""
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_SLOTS)).cast("int")


def _word_slots(entries: DataFrame, word: str) -> Column:
    """All rows of a lookup table as one value: an array of slots, each with the entries of its words."""
    filled = entries.groupBy(_slot(F.col(word)).alias("slot")).agg(F.collect_list(F.struct(*entries.columns)).alias("entries"))
    slots = entries.sparkSession.range(WORD_SLOTS).select(F.col("id").cast("int").alias("slot")).join(filled, "slot", "left")
    held = F.struct("slot", F.coalesce("entries", F.array()).alias("entries"))
    return slots.agg(F.sort_array(F.collect_list(held))["entries"]).scalar()


def _entries(slots: Column, name: str, word: Column) -> Column:
    """The entries of ``word``, which stands in their field ``name``."""
    return F.filter(slots[_slot(word)], lambda entry: entry[name] == word)


def _token_sums(text: Column, lexicon: Column) -> Column:
    """What both sentiment routes need to know of a text's tokens, as a struct."""
    def words(text: Column) -> Column:
        """The sentiment words of a text, from its ``tokens``, these in ``low`` case, and ``has_lower``."""
        def scored(entries: Column, but: Column) -> Column:
            def word(entry: Column, i: Column) -> Column:
                previous = [F.get(entries, i - step)["kind"] for step in range(1, PRECEDING_WINDOW + 1)]

                def count(kind: str) -> Column:
                    return sum(F.coalesce((p == kind).cast("int"), F.lit(0)) for p in previous)

                token, base = text["tokens"][i], entry["valence"]
                caps = (token == F.upper(token)) & (token != text["low"][i]) & text["has_lower"]
                magnitude = F.abs(base) + F.when(caps, CAPS_BOOST).otherwise(0.0) + BOOSTER_STEP * (count("booster") - count("dampener"))
                place = F.when((but == 0) | (i + 1 == but), 1.0).when(i + 1 < but, BEFORE_BUT_FACTOR).otherwise(AFTER_BUT_FACTOR)
                negated = F.coalesce(previous[0] == "negator", F.lit(False))
                return F.when(entry["kind"] == "word", F.struct(
                    (F.signum(base) * magnitude * F.pow(F.lit(NEGATION_FACTOR), count("negator")) * place).alias("v"),
                    (entry["polarity"] * F.when(negated, POLARITY_NEGATION_FACTOR).otherwise(1.0)).alias("c"),
                    entry["subjectivity"].alias("s")))
            return F.filter(F.transform(entries, word), lambda x: x.isNotNull())

        found = F.transform(text["low"], lambda low: F.get(_entries(lexicon, "term", low), F.lit(0)))
        return _bound(found, lambda entries: _bound(F.array_position(text["low"], "but"), lambda but: scored(entries, but)))

    def mean(values: Column) -> Column:
        return F.coalesce(F.try_divide(_total(values), F.size(F.filter(values, lambda x: x.isNotNull()))), F.lit(0.0))

    def sums(n: Column, found: Column) -> Column:
        v = found["v"]
        return F.struct(
            n.alias("_n"), _total(v).alias("_sum"),
            _total(F.filter(v, lambda x: x > 0)).alias("_pos_sum"), (0.0 - _total(F.filter(v, lambda x: x < 0))).alias("_neg_sum"),
            (n - F.size(F.filter(v, lambda x: x != 0))).alias("_neutral_n"),
            mean(found["c"]).alias("p_polarity"), mean(found["s"]).alias("p_subjectivity"))

    return _bound(F.coalesce(text_tokens(text), F.array().cast("array<string>")), lambda tokens: _bound(
        F.struct(tokens.alias("tokens"), F.transform(tokens, F.lower).alias("low"), F.coalesce(text.rlike(r"\p{Ll}"), F.lit(False)).alias("has_lower")),
        lambda known: _bound(words(known), lambda found: sums(F.size(tokens), found))))


def lexicon_scores(df: DataFrame, keys: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """Both sentiment routes for every text.

    Returns the columns ``keys``, the valence route (``v_compound`` .. ``v_negative``) and
    the polarity route (``p_polarity``, ``p_subjectivity``). The lexicon has each term once.
    """
    slots = _word_slots(lexicon.select("term", "kind", "valence", "polarity", "subjectivity"), "term")
    exclamations = F.least(F.coalesce(F.regexp_count(F.col(text), F.lit("!")), F.lit(0)), F.lit(MAX_EXCLAMATIONS))
    sums = (df.withColumn("_terms", slots).select(*keys, exclamations.alias("_excl"), _bound(F.col("_terms"), lambda terms: _token_sums(F.col(text), terms)).alias("_sums"))
            .select(*keys, "_excl", "_sums.*"))
    # Token valences that cancel exactly can leave rounding noise whose sign
    # depends on summation order; treat such sums as the zero they are.
    s = F.col("_sum")
    s = F.when(F.abs(s) < ZERO_TOLERANCE, F.lit(0.0)).otherwise(s)
    s = F.when(s != 0, s + F.signum(s) * EXCLAMATION_STEP * F.col("_excl")).otherwise(s)
    total = F.col("_pos_sum") + F.col("_neg_sum") + F.col("_neutral_n")
    has = F.col("_n") > 0
    return sums.select(
        *keys,
        F.when(has, s / F.sqrt(s * s + NORMALIZATION_ALPHA)).otherwise(0.0).alias("v_compound"),
        F.when(has, F.col("_pos_sum") / total).otherwise(0.0).alias("v_positive"),
        F.when(has, F.col("_neutral_n") / total).otherwise(1.0).alias("v_neutral"),
        F.when(has, F.col("_neg_sum") / total).otherwise(0.0).alias("v_negative"),
        "p_polarity", "p_subjectivity")


def valence_columns(prefix: str = "v_") -> list[Column]:
    return [F.col(f"{prefix}{c}").alias(c) for c in SCORE_COLUMNS]


def polarity_columns() -> list[Column]:
    p = F.col("p_polarity")
    return [p.alias("compound"), F.greatest(F.lit(0.0), p).alias("positive"),
            (1.0 - F.abs(p)).alias("neutral"), F.greatest(F.lit(0.0), -p).alias("negative")]


def detect_language(df: DataFrame, keys: list[str], text: str, language_words: DataFrame,
                    min_chars: int = 3) -> DataFrame:
    """The language whose common words weigh most in the text; 'unknown' when none match.

    Ties go to the alphabetically first code. Texts under ``min_chars``
    stripped characters are 'unknown'. Repeated (lang, word) rows count once.
    """
    words = language_words.select("lang", "word", "weight").dropDuplicates(["lang", "word"])
    t = F.col(text)
    long = F.coalesce(F.length(F.regexp_replace(t, r"(?U)^\s+|\s+$", "")) >= min_chars, F.lit(False))

    def likeliest(found: Column) -> Column:
        return F.array_min(F.transform(F.array_distinct(found["lang"]), lambda lang: F.struct(
            (-_total(F.filter(found, lambda entry: entry["lang"] == lang)["weight"])).alias("order"), lang.alias("lang"))))["lang"]

    language = _bound(F.col("_words"), lambda slots: _bound(
        F.flatten(F.transform(text_tokens(t), lambda token: _entries(slots, "word", token))), likeliest))
    return df.withColumn("_words", _word_slots(words, "word")).select(*keys, F.coalesce(F.when(long, language), F.lit("unknown")).alias("language"))


def analyze_text(df: DataFrame, keys: list[str], text: str, lexicon: DataFrame,
                 language_words: DataFrame) -> DataFrame:
    """Clean, detect the language, score by the language's route, label, give a confidence.

    English texts take the valence route (no subjectivity); every other
    result, 'unknown' included, takes the polarity route. An empty cleaned
    text is neutral with language 'unknown'.
    """
    cleaned = df.select(*keys, clean_review_text(F.col(text)).alias("_clean"))
    marked = cleaned.withColumn("_empty", F.col("_clean") == "")
    known = detect_language(marked, [*keys, "_empty", "_clean"], "_clean", language_words)
    scores = lexicon_scores(known, [*keys, "_empty", "language"], "_clean", lexicon)
    en = F.col("language") == "en"
    valence = dict(zip(SCORE_COLUMNS, valence_columns()))
    polarity = dict(zip(SCORE_COLUMNS, polarity_columns()))
    neutral = {"compound": 0.0, "positive": 0.0, "neutral": 1.0, "negative": 0.0}
    cols = [F.when(F.col("_empty"), F.lit(neutral[c])).when(en, valence[c]).otherwise(polarity[c]).alias(c)
            for c in SCORE_COLUMNS]
    out = scores.select(
        *keys,
        F.when(F.col("_empty"), F.lit("unknown")).otherwise(F.col("language")).alias("language"),
        *cols,
        F.when(F.col("_empty") | en, F.lit(None).cast("double")).otherwise(F.col("p_subjectivity"))
        .alias("subjectivity"))
    return out.withColumns({"sentiment_label": sentiment_label("compound"),
                            "confidence": F.abs(F.col("compound"))})


ANALYSIS_COLUMNS = ["language", "compound", "positive", "neutral", "negative", "subjectivity",
                    "sentiment_label", "confidence"]
