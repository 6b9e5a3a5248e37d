"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and the folder with
the other tables. Stages are written as Parquet and read again in between, so a
lost machine costs no more than its share of one stage.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, language, packing, simhash, tokens, toxicity
from marketlens.sources.sinks import store_parquet

TOXIC = 0.3
READ = ("doc_id", "text", "lang")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """A stage that returns the columns of its documents untouched, whatever their names.

    Columns that no stage reads pass through under numbers, so they can neither clash
    with what a stage works out nor be misread as parts of a name.
    """
    @functools.wraps(stage)
    def apply(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        numbered = docs.toDF(*[name if name in READ else f"_column_{i}" for i, name in enumerate(docs.columns)])
        return stage(spark, numbered, sf_dir).toDF(*docs.columns)

    return apply


@keeps_columns
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a classifier learned from ``labels`` finds toxic."""
    scored = toxicity.score(docs, toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.where(F.col("toxic_score") < TOXIC).select(*docs.columns)


@keeps_columns
def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no known language, and names the language of those that lack one.

    A text far from all profiles stays if it names the language that it is nearest
    to. If no document names its language, none is known, and all stay.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs
    found = language.identify(docs, profiles)
    known = language.recognised() | (F.col("lang_pred") != language.UNKNOWN) & F.col("lang").eqNullSafe(F.col("lang_pred"))
    return found.where(known).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


@keeps_columns
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of near copies."""
    return simhash.one_of_each(docs, shingle=4, distance=4)


@keeps_columns
def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in benchmark items."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.judged(decontamination.find_passages(docs, items)).where("not contaminated").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fills training sequences with documents that share rare tokens."""
    return packing.pack(docs, tokens.vocabulary_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_languages),
    ("near copies", remove_near_copies),
    ("benchmarks", remove_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents``; every stage but the last is stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = store_parquet(spark, stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, sf_dir)
