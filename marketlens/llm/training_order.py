"""Token sequences of one length, stored in the order in which training reads them.

A keyed permutation gives each sequence its slot, so a shuffle of any size needs
no random numbers and no list of positions: it can be repeated, and undone, from
the key. Shards hold runs of slots, and training reads them one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.text import mixed
from marketlens.llm.tokens import binary, encoded, load
from marketlens.session import new_output_dir
from marketlens.sources.sinks import passing_table

ROUNDS = 6
DOCS_PER_PART = 10_000
SHARDS_PER_TASK = 4


def permuted(places: np.ndarray, total: int, key: int) -> np.ndarray:
    """Where a keyed shuffle of ``range(total)`` puts each place.

    A Feistel network permutes the next larger power of four; a value that
    leaves the range walks on along its cycle until it is back.
    """
    half = np.uint64(max(1, -(-(total - 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    keys = mixed(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(key * ROUNDS % (1 << 63)))
    value = places.astype(np.uint64)
    walking = np.arange(len(value))
    while len(walking):
        left, right = value[walking] >> half, value[walking] & low
        for round_key in keys:
            left, right = right, left ^ (mixed(right ^ round_key) & low)
        value[walking] = left << half | right
        walking = walking[value[walking] >= total]
    return value.astype(np.int64)


def sequences(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 1, padding: int = 0) -> DataFrame:
    """Cuts the joined ids of ``docs (doc_id, text)`` into sequences of ``length``.

    Columns: ``part`` and ``place`` (a part of the documents, and the place in it),
    ``ids`` in little-endian integers of the vocabulary's size, ``n_tokens``
    (without padding, which only a part's last sequence has) and ``doc_ids``.

    A document's part follows from its id and text, and parts are read in the order of
    both, so the sequences are the same however the input is cut into files.
    """
    parts = max(1, -(-docs.count() // DOCS_PER_PART))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    docs = docs.repartitionById(parts, F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")).sortWithinPartitions("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        ids, names, ends = np.empty(0, load(tokenizer).type), np.empty(0, object), np.empty(0, np.int64)

        def rows(count: int) -> pa.RecordBatch:
            """The first ``count`` sequences of what is held."""
            begins = np.arange(count) * length
            first = np.searchsorted(ends, begins, side="right")
            last = np.searchsorted(ends, np.minimum(begins + length, ends[-1]))
            return pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(count, part, np.int32)), "place": pa.array(begins // length + place),
                "ids": binary(ids[:count * length], begins), "n_tokens": pa.array(np.minimum(ends[-1] - begins, length)),
                "doc_ids": pa.array([names[a:b + 1].tolist() for a, b in zip(first, last)], pa.list_(pa.int64()))})

        for batch, more, counts in encoded(batches, tokenizer, end):
            names = np.concatenate((names, np.array(batch["doc_id"].to_pylist(), object)))
            ends = np.concatenate((ends, np.cumsum(counts) + len(ids)))
            ids = np.concatenate((ids, more.astype(ids.dtype)))
            if count := len(ids) // length:
                yield rows(count)
                place, ids, ends = place + count, ids[count * length:], ends - count * length
                names, ends = names[ends > 0], ends[ends > 0]
        if len(ids):
            ids = np.concatenate((ids, np.full(length - len(ids), padding, ids.dtype)))
            yield rows(1)

    return docs.mapInArrow(cut, "part int, place bigint, ids binary, n_tokens bigint, doc_ids array<bigint>")


_ROW = "slot bigint, shard bigint, place_in_shard bigint, ids binary, n_tokens bigint, doc_ids array<bigint>, index bigint"


def training_order(docs: DataFrame, tokenizer: str, key: int, length: int = 2048, shard_slots: int = 4096, path: str | None = None) -> DataFrame:
    """Writes every sequence of ``docs`` at its slot into shards and reads them back, as ``read_from`` does.

    Columns: slot, shard, place_in_shard, ids, n_tokens, doc_ids, index. Slots run
    from 0 without gaps. A shard is one file of ``shard_slots`` of them, the last
    one perhaps shorter, so a reader finds slot s as row s % shard_slots of shard
    s // shard_slots. ``index`` is the place before the shuffle. Null texts add
    only their closing id; no documents give no rows. The shards go to ``path``,
    a new folder, by default in the session's work area; ``read_from`` resumes there.
    """
    spark = docs.sparkSession
    path = path or new_output_dir(spark, "training_shards")
    with passing_table(spark, sequences(docs, tokenizer, length), "token_sequences") as stored:
        counts = stored.groupBy("part").agg(F.count("*").alias("n"))
        before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        offsets = counts.select("part", before.alias("before"))
        total = stored.count()

        @F.pandas_udf("bigint")
        def slot(index: pd.Series) -> pd.Series:
            return pd.Series(permuted(index.to_numpy(), total, key))

        placed = stored.join(F.broadcast(offsets), "part").withColumn("index", F.col("before") + F.col("place")).withColumn("slot", slot("index"))
        write_shards(placed.select(
            "slot", F.floor(F.col("slot") / shard_slots).alias("shard"), (F.col("slot") % shard_slots).alias("place_in_shard"),
            "ids", "n_tokens", "doc_ids", "index"), path, -(-total // shard_slots))
    return read_from(spark, path, 0, shard_slots)


def write_shards(placed: DataFrame, path: str, shards: int) -> None:
    """Writes a folder with one file for each of ``shards``; its rows have one size and stand in slot order.

    A task writes up to ``SHARDS_PER_TASK`` of them, one after the other.
    """
    task = F.floor(F.col("shard") / SHARDS_PER_TASK).cast("int")
    whole = placed.repartitionById(max(1, -(-shards // SHARDS_PER_TASK)), task).sortWithinPartitions("shard", "slot")
    whole.write.option("compression", "zstd").partitionBy("shard").parquet(path)


def read_from(spark: SparkSession, path: str, slot: int, shard_slots: int = 4096) -> DataFrame:
    """What training has yet to read once it has read all slots before ``slot``; earlier shards aren't opened.

    The rows of a shard stand in order, so a reader that opens one shard after the other
    needs no sort. Spark may return the shards themselves in any order.
    """
    rows = spark.read.schema(_ROW).parquet(path).where((F.col("shard") >= slot // shard_slots) & (F.col("slot") >= slot))
    return rows.select("slot", "shard", "place_in_shard", "ids", "n_tokens", "doc_ids", "index")
