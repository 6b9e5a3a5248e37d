"""Near copies by SimHash: fingerprints of word shingles that differ in few bits.

Fingerprints are compared only where they agree on some bands of bits, which
every close pair does; the fingerprints that share a band value form one shard,
searched with a BK-tree. Shards hold distinct fingerprints, so thousands of
exact copies count once. Links never leave Spark: each shard reports one link for
each member, and components are joined up in a few rounds.

The trees aren't broadcast, since nothing bounds their total size: each is built
where its shard's searches run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bk_tree import linked_groups
from marketlens.llm.components import connected_components
from marketlens.llm.text import SPACED, chunks, words
from marketlens.sources.sinks import cut_lineage, store_parquet

SEED = 42


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text; 0 for texts without words."""
    found = words(texts, SPACED)
    count = np.diff(found.first)
    # One space after each word, nothing else between them: then a shingle is one slice.
    inside = SPACED[found.data]
    kept = inside.copy()
    kept[found.ends] = True
    joined = np.where(inside, found.data, np.uint8(32))[kept].tobytes()
    ends = np.cumsum(found.ends - found.starts + 1) - 1
    starts = ends - (found.ends - found.starts)
    shingles = np.where(count, np.maximum(count - shingle + 1, 1), 0)
    has = np.flatnonzero(shingles)
    first = np.repeat(found.first[has] - np.cumsum(shingles[has]) + shingles[has], shingles[has]) + np.arange(shingles.sum())
    last = np.minimum(first + shingle, np.repeat(found.first[has + 1], shingles[has])) - 1
    digest = xxhash.xxh64_intdigest
    value = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())), np.uint64, len(first))
    result = np.zeros(len(texts), np.uint64)
    if len(has):
        bits = np.unpackbits(value.view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, np.cumsum(shingles[has]) - shingles[has], axis=0, dtype=np.int32)
        result[has] = np.packbits(2 * ones > shingles[has, None], axis=1).view(np.uint64).ravel()
    return result


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash of ``text`` over ``shingle`` successive words.

    Words are cut at ASCII white space, A-Z in lower case; shingles count as
    often as they occur and are hashed with XXH64. A shorter text is one
    shingle; a null or blank one gets fingerprint 0. An older column of this name
    is replaced.
    """
    docs = docs.drop("fingerprint")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.append_column("fingerprint", pa.array(text_fingerprints(batch["text"], shingle).view(np.int64)))

    return docs.mapInArrow(add, docs.select("*", F.lit(0).cast("bigint").alias("fingerprint")).schema)


def fingerprint_groups(prints: DataFrame, distance: int = 4, bands: int = 6) -> DataFrame:
    """``(node, component)`` of the fingerprints that a chain of links joins to others.

    A link is a pair that differs in at most ``distance`` bits. Of ``bands``
    bands, such a pair agrees on ``bands - distance``; more bands make more but
    smaller shards, which suits more than about 10^9 fingerprints.
    """
    cuts = np.linspace(0, 64, bands + 1).astype(int)
    band = [sum(1 << i for i in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(band, bands - distance)]
    signed = [int(np.uint64(mask).view(np.int64)) for mask in masks]
    distinct = prints.select("fingerprint").distinct()
    shards = distinct.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed])))
    free = np.array([~mask & (1 << 64) - 1 for mask in masks], np.uint64)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        value, mask, key = (column.to_numpy() for column in pa.Table.from_batches(held).columns)
        order = np.lexsort((value, key, mask))
        value, mask, key = value[order], mask[order], key[order]
        begins = np.flatnonzero(np.concatenate(([True], (np.diff(key) != 0) | (np.diff(mask) != 0))))
        first = linked_groups(value.view(np.uint64), begins, free[mask[begins]], distance)
        tied = first != np.arange(len(value))
        yield pa.RecordBatch.from_arrays([pa.array(value[tied]), pa.array(value[first[tied]])], ["a", "b"])

    return connected_components(shards.repartition("pos", "col").mapInArrow(link, "a bigint, b bigint"))


def near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs (doc_id, text)``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and ``component_id`` is the smallest doc_id reachable over links, its own
    included. Blank texts share fingerprint 0 and link like others. Null ids
    never name a component; one of only such rows has a null name.
    """
    prints = cut_lineage(fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"))
    groups = fingerprint_groups(prints, distance)
    least = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
             .join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    named = least.groupBy("component").agg(F.min("least").alias("component_id"))
    names = least.join(named, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row left of each group of near copies, the one with the smallest doc_id.

    Rows are told apart by a number of their own, so null and repeated ids are
    handled as well: a null id comes last, and of repeated ids one row stays.
    """
    own = "_row_number_"
    tagged = store_parquet(docs.sparkSession, fingerprints(docs.withColumn(own, F.monotonically_increasing_id()), shingle), "fingerprints")
    groups = fingerprint_groups(tagged, distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", own)).alias("first")
    least = (tagged.groupBy("fingerprint").agg(first)
             .join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"))
    kept = least.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select(f"first.{own}")
    return tagged.join(kept, own, "left_semi").select(*docs.columns)
