"""Jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import context_mixing, decontamination, divergence, language, neighbours, packing, repeats, sharding, simhash, tokens, toxicity, training_order


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands in benchmark items, and in which."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.judged(decontamination.find_passages(docs, _table(spark, folder, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "spans")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the smallest id among its near copies."""
    found = simhash.near_copies(_table(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5, reach=1.0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents that lie close by source, language and size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", "lang", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.curve_shards(docs, ["source", "lang", "size"], ["text_crc32", "doc_id"], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve_index")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Documents packed with their lexical neighbours into sequences of 2048 token ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokens.vocabulary_path(tokenizer))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shuffled_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as token sequences of one length, in training order."""
    return training_order.training_order(_table(spark, folder, "documents"), tokens.vocabulary_path(tokenizer), key=20_240_613)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models don't learn from, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of those that name theirs."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", _held_out(5, 0).alias("held_out"))
    found = language.identify(docs.drop("lang"), language.learn_profiles(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", _held_out(4, 2).alias("held_out"))
    labels = _table(spark, folder, "labels").where(~_held_out(4, 2))
    found = toxicity.score(docs, toxicity.learn(docs, labels))
    return found.select("doc_id", "held_out", F.col("toxic_score").alias("score"), (F.col("toxic_score") >= 0.3).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is, learned from six sevenths of them, beside plain word frequencies."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (~_held_out(7, 2)).alias("learn"))
    return context_mixing.score_texts(docs).withColumn("held_out", ~F.col("learn")).drop("learn")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, and the words that set each apart."""
    return divergence.audit_sources(_table(spark, folder, "documents"), least_docs=3, top=200)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without the passages of 20 words that stand earlier in the corpus."""
    found = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), size=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
