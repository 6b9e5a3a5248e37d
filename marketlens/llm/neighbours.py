"""Nearest vectors by vantage-point trees, one for each shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF = 128


class VantageTree:
    """Splits vectors by their distance to a vantage point, again and again.

    Distances are Euclidean between unit vectors, which order as cosines do and
    obey the triangle inequality that cosines don't.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.root = self._split(np.arange(len(ids)))

    def _cosines(self, vectors: np.ndarray, norms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        # One sum for each pair, always in the same order: equal vectors get equal scores.
        return np.einsum("qd,nd->qn", vectors, self.vectors[rows]) / (norms[:, None] * self.norms[rows])

    def _distances(self, vectors: np.ndarray, norms: np.ndarray, row: int) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * self._cosines(vectors, norms, np.array([row]))[:, 0]))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        point = rows[len(rows) // 2]
        distance = self._distances(self.vectors[rows], self.norms[rows], point)
        order, half = np.argsort(distance, kind="stable"), len(rows) // 2
        inner, outer = order[:half], order[half:]
        return point, distance[inner[-1]], distance[outer[0]], self._split(rows[inner]), self._split(rows[outer])

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest vectors of other ids, nearest first; a score of -inf marks no find."""
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        near = np.full((len(ids), k), np.iinfo(np.int64).max)
        score = np.full((len(ids), k), -np.inf)

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                found = np.where(self.ids[node] == ids[asked, None], -np.inf, self._cosines(vectors[asked], norms[asked], node))
                found = np.concatenate((score[asked], found), axis=1)
                names = np.concatenate((near[asked], np.broadcast_to(self.ids[node], (len(asked), len(node)))), axis=1)
                best = np.lexsort((names, -found))[:, :k]
                near[asked], score[asked] = np.take_along_axis(names, best, 1), np.take_along_axis(found, best, 1)
                return
            point, inner_end, outer_start, inner, outer = node
            distance = self._distances(vectors[asked], norms[asked], point)
            inside = distance < (inner_end + outer_start) / 2
            visit(inner, asked[inside])
            visit(outer, asked[~inside])
            radius = reach * np.sqrt(np.maximum(0, 2 - 2 * score[asked, -1])) + 1e-7
            visit(outer, asked[inside & (distance + radius >= outer_start)])
            visit(inner, asked[~inside & (distance - radius <= inner_end)])

        visit(self.root, np.arange(len(ids)))
        return near, score


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["embedding"].combine_chunks()
    return table["vec_id"].to_numpy(), vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
    """Pieces of sorted batches that hold either vectors or queries of a single shard."""
    for batch in batches:
        marks = np.column_stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("size", "shard", "asks")])
        starts = np.flatnonzero(np.concatenate(([len(marks) > 0], (marks[1:] != marks[:-1]).any(axis=1))))
        for start, end in zip(starts, [*starts[1:], len(marks)]):
            yield tuple(marks[start, :2]), bool(marks[start, 2]), batch.slice(start, end - start)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, reach: float = 1.0, shard_rows: int = 100_000) -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding. A shard's vectors reach their task ahead
    of the queries: the tree is built once, and the queries pass it batch by batch, so
    a task holds one shard and one batch however many queries there are. A subtree
    is skipped if it lies farther off than ``reach`` times the k-th best distance
    so far: 1 gives the exact result, less is faster and may miss some.

    Equal scores are ordered by vec_id. A query never finds its own id; a row that
    is repeated as a whole counts once. Vectors that are null, empty, all zero or
    hold null or non-finite components take no part, and only vectors of the same
    length are compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)

    def usable(table: DataFrame) -> DataFrame:
        return table.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite)

    shards = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-vectors.count() // shard_rows))
    held = usable(vectors).select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"))
    asked = usable(queries).distinct().select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"))
    placed = (held.unionByName(asked).withColumn("size", F.size("embedding"))
              .repartitionById(shards, "shard").sortWithinPartitions("size", "shard", "asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, own, tree = None, [], None
        for shard, asks, piece in _stretches(batches):
            if shard != present:
                present, own, tree = shard, [], None
            if not asks:
                own.append(piece)
                continue
            if tree is None:
                if not own:
                    continue
                ids, values = _unpacked(pa.Table.from_batches(own))
                whole = np.unique(np.column_stack((ids.view(np.float64), values)).view(np.uint64), axis=0, return_index=True)[1]
                own, tree = [], VantageTree(ids[whole], values[whole])
            query_ids, query_values = _unpacked(pa.Table.from_batches([piece]))
            near, score = tree.search(query_ids, query_values, k, reach)
            found = score > -np.inf
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, found.sum(axis=1))), pa.array(near[found]), pa.array(score[found])],
                                             ["query_id", "vec_id", "score"])

    found = placed.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "found"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score"))
