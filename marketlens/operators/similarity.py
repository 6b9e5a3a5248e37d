"""Texts most like each other, by the words that weigh most in them.

One in every few hundred texts is a leader, and each text joins the leaders that it is
most like. Texts that share a leader are compared with each other, over all their terms.
Followers of a popular leader are dealt out to parts, and every two parts are compared,
so no task holds more than two parts and no pair is left out. Equal texts are compared
once, as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.sinks import cut_lineage

#: Length of the vectors that texts are compared with leaders by; terms share their places.
PLACES = 256
#: Terms that are compared at a time.
TERMS_AT_ONCE = 1024

PAIRS = "_row_id bigint, similar_row_id bigint, similarity double"


def _top(df: DataFrame, group: str, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of each group; Spark keeps no more than these from each task."""
    ranked = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n)


def term_weights(bow: DataFrame, n_docs: int) -> DataFrame:
    """(_row_id, terms, weights): one row for each document, rarer terms weighing more; terms are hashed and sorted."""
    weighed = bow.select("_row_id", F.xxhash64("term").alias("term"), (F.col("count") * F.ln(F.lit(n_docs) / F.col("df"))).alias("weight"))
    lists = weighed.where("weight > 0").groupBy("_row_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("t"))
    return lists.select("_row_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))


def _unit_entries(lists: pa.Array | pa.ChunkedArray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and weight of all entries of the vectors that ``lists`` has the sizes of, each scaled to length 1."""
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    return row, weight / np.sqrt(np.bincount(row, weight * weight, minlength=len(lists)))[row]


def _flat(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Terms and weights of the rows, one row after the other."""
    term, weight = (pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "weights"))
    return term, weight


def _keys(term: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A number for each term with its weight; as terms are hashes, so are these sums."""
    return term + weight.view(np.int64)


def _distinct_entries(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys in ascending order, terms and weights of the entries that ``texts`` are made of.

    A term has one weight for each number of times that a text holds it, so these
    grow with the vocabulary, not with the texts.
    """
    found = texts.select(F.explode(F.arrays_zip("terms", "weights")).alias("entry")).select("entry.*").distinct().toArrow()
    term, weight = found["terms"].to_numpy(), found["weights"].to_numpy()
    order = np.argsort(_keys(term, weight))
    return _keys(term, weight)[order], term[order], weight[order]


def _short_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The rows' vectors with every term added to or taken from one of PLACES places."""
    term, weight = _flat(rows)
    row, weight = _unit_entries(rows["terms"], weight)
    signed = np.where(term >> 32 & 1, weight, -weight)
    return np.bincount(row * PLACES + term % PLACES, signed, minlength=rows.num_rows * PLACES).reshape(-1, PLACES).astype(np.float32)


def _follow(texts: DataFrame, one_in: int, leaders: int, keys: Broadcast) -> DataFrame:
    """The places in ``keys`` of each text's entries, and the numbers of the ``leaders`` leaders that it is most like."""
    chosen = texts.where(F.pmod(F.xxhash64("_row_id"), F.lit(one_in)) == 0).orderBy("_row_id").select("terms", "weights").toArrow()
    vectors = texts.sparkSession.sparkContext.broadcast(_short_vectors(chosen) if chosen.num_rows > leaders else np.zeros((1, PLACES), np.float32))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = min(leaders, len(vectors.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                near = np.argpartition(_short_vectors(part) @ vectors.value.T, -count, axis=1)[:, -count:]
                lists = pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * count, near.ravel().astype(np.int32))
                size = pc.list_value_length(part["terms"]).to_numpy()
                places = np.searchsorted(keys.value, _keys(*_flat(part))).astype(np.int32)
                entries = pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), places)
                yield pa.RecordBatch.from_arrays([part["_row_id"], entries, lists], ["_row_id", "entries", "leaders"])

    return texts.mapInArrow(nearest, "_row_id bigint, entries array<int>, leaders array<int>")


def _nearest_pairs(likeness: np.ndarray, ids: np.ndarray, others: np.ndarray, k: int) -> pa.Table:
    """The ``k`` largest entries above 0 of each row; ties go to the smaller id."""
    least = np.partition(likeness, -k, axis=1)[:, -k, None] if likeness.shape[1] > k else 0
    row, other = np.nonzero((likeness >= least) & (likeness > 0))
    found = likeness[row, other]
    order = np.lexsort((others[other], -found, row))
    row, other, found = row[order], other[order], found[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pa.table({"_row_id": ids[row[kept]], "similar_row_id": others[other[kept]], "similarity": found[kept]})


def _compare(rows: pa.Table, terms: np.ndarray, weights: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest texts of each text: those of the other part, or of its own if there is one part only."""
    entry = pc.list_flatten(rows["entries"]).to_numpy()
    term = terms[entry]
    row, weight = _unit_entries(rows["entries"], weights[entry])
    _, term, uses = np.unique(term, return_inverse=True, return_counts=True)
    shared = uses > 1
    row, weight, term = row[shared[term]], weight[shared[term]], (np.cumsum(shared) - 1)[term[shared[term]]]
    order = np.argsort(term, kind="stable")
    row, weight, term = row[order], weight[order], term[order]
    part, ids = rows["part"].to_numpy(), rows["_row_id"].to_numpy()
    first, second = part == part.min(), part == part.max()
    likeness = np.zeros((first.sum(), second.sum()))
    for start in range(0, int(shared.sum()), TERMS_AT_ONCE):
        here = slice(*np.searchsorted(term, (start, start + TERMS_AT_ONCE)))
        table = np.zeros((rows.num_rows, min(TERMS_AT_ONCE, int(shared.sum()) - start)))
        table[row[here], term[here] - start] = weight[here]
        likeness += table[first] @ table[second].T
    likeness = np.minimum(likeness.round(12), 1)
    if part.min() == part.max():
        np.fill_diagonal(likeness, 0)
        return _nearest_pairs(likeness, ids, ids, k)
    return pa.concat_tables([_nearest_pairs(likeness, ids[first], ids[second], k), _nearest_pairs(likeness.T, ids[second], ids[first], k)])


def similar_texts(texts: DataFrame, k: int, one_in: int, leaders: int, part_size: int) -> DataFrame:
    """(_row_id, similar_row_id, similarity): the ``k`` nearest found for each of ``texts``, which all differ.

    Each text is sent to several groups, as numbers that stand for its terms and weights.
    """
    keys, *entries = _distinct_entries(texts)
    context = texts.sparkSession.sparkContext
    known = context.broadcast(entries)
    joined = cut_lineage(_follow(texts, one_in, leaders, context.broadcast(keys)))
    followers = joined.select(F.explode("leaders").alias("leader")).groupBy("leader").agg(F.ceil(F.count("*") / part_size).cast("int").alias("parts"))
    placed = joined.select("_row_id", "entries", F.explode("leaders").alias("leader")).join(F.broadcast(followers), "leader")
    part = F.pmod(F.xxhash64("_row_id", "leader"), F.col("parts")).cast("int")
    # With more than one part, a part is compared with itself in a group of its own.
    meets = placed.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    groups = meets.groupBy("leader", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    found = groups.applyInArrow(lambda rows: _compare(rows.select(["_row_id", "entries", "part"]), *known.value, k), PAIRS)
    once = found.repartition("_row_id").groupBy("_row_id", "similar_row_id").agg(F.max("similarity").alias("similarity"))
    return _top(once, "_row_id", k, F.desc("similarity"), F.asc("similar_row_id")).drop("rank")


def similar_documents(bow: DataFrame, n_docs: int, k: int = 10, one_in: int = 500, leaders: int = 3, part_size: int = 2000) -> DataFrame:
    """(_row_id, rank, similar_row_id, similarity): the ``k`` nearest documents found for each one.

    ``bow`` has (_row_id, term, count, df). Similarity is the cosine over all terms and
    exact for each pair; ties go to the smaller id. One document ``one_in`` so many is a
    leader. A neighbour is missed if it has none of a document's nearest ``leaders``
    leaders among its own.
    """
    text = F.md5(F.concat_ws(" ", F.col("terms").cast("array<string>"), F.col("weights").cast("array<string>")))
    docs = cut_lineage(term_weights(bow, n_docs).withColumn("text", text))
    texts = cut_lineage(docs.groupBy("text").agg(F.min("_row_id").alias("first"), F.first("terms").alias("terms"), F.first("weights").alias("weights")))
    found = cut_lineage(similar_texts(texts.select(F.col("first").alias("_row_id"), "terms", "weights"), k, one_in, leaders, part_size))

    # Each text's list holds the document itself, which is left out when the list is handed to its documents.
    named = docs.select("_row_id", "text").join(texts.select("text", "first"), "text").select("first", "_row_id")
    copies = _top(named.where("_row_id != first"), "first", k, F.asc("_row_id")).select("first", F.col("_row_id").alias("copy"))
    near = found.withColumnRenamed("_row_id", "first")
    spread = near.join(copies.withColumnRenamed("first", "similar_row_id"), "similar_row_id").select("first", F.col("copy").alias("similar_row_id"), "similarity")
    own = texts.select("first", F.col("first").alias("copy")).unionByName(copies).select("first", F.col("copy").alias("similar_row_id"), F.lit(1.0).alias("similarity"))
    best = _top(near.unionByName(spread).unionByName(own), "first", k + 1, F.desc("similarity"), F.asc("similar_row_id"))
    lists = best.groupBy("first").agg(F.sort_array(F.collect_list(F.struct("rank", "similar_row_id", "similarity"))).alias("best"))
    others = F.slice(F.filter("best", lambda entry: entry["similar_row_id"] != F.col("_row_id")), 1, k)
    return named.join(lists, "first").select("_row_id", F.posexplode(others).alias("rank", "b")).select(
        "_row_id", (F.col("rank") + 1).alias("rank"), "b.similar_row_id", "b.similarity")
