"""Shards along a Hilbert curve through several metadata dimensions.

Rows that are close on the curve are alike in all dimensions, so each shard
covers a small range of every one, and a reader that filters on any of them can
skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ordering import dense_ordinal


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position on the Hilbert curve of each cell, a row of coordinates below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):  # undo the turns of each subcube, the largest first
        low = (1 << bit) - 1
        for axis in range(len(x)):
            flip = x[axis] >> bit & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in range(1, bits):
        turn ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for row in x:
            place = place << 1 | row >> bit & 1
    return place


def _text_cuts(rows: DataFrame, name: str, cells: int) -> list[str]:
    """The texts at which a column's distinct values, in order, fall into ``cells`` even parts."""
    values = dense_ordinal(rows.select(F.col(name).alias("value")).where("value is not null").distinct(), "value", "rank")
    total = values.count()
    starts = sorted({-(-i * total // cells) for i in range(1, cells)} - {0})
    return sorted(row.value for row in values.where(F.col("rank").isin(starts)).collect())


def curve_order(rows: DataFrame, dimensions: list[str], bits: int = 5) -> DataFrame:
    """Adds ``curve_index``: where a row lies on the curve through ``dimensions``.

    Each dimension is cut into ``2 ** bits`` cells: numbers at their quantiles over all
    rows, texts at those of their distinct values, compared as a whole. Null lies in the
    first cell.
    """
    kinds, cells = dict(rows.dtypes), 2 ** bits
    texts = [name for name in dimensions if kinds[name] == "string"]
    numbers = [name for name in dimensions if kinds[name] != "string"]
    cuts = {name: _text_cuts(rows, name, cells) for name in texts}
    if numbers:
        shares = [i / cells for i in range(1, cells)]
        cuts |= zip(numbers, rows.agg(*[F.percentile_approx(F.col(name).cast("double"), shares, 10_000) for name in numbers]).first())

    def cell(name: str) -> Column:
        if not cuts[name]:
            return F.lit(0)
        value, ends = F.col(name), F.array(*map(F.lit, cuts[name]))
        passed = F.filter(ends, lambda x: x <= value) if name in texts else F.filter(ends, lambda x: x < value.cast("double"))
        return F.when(value.isNull(), 0).otherwise(F.size(passed))

    @F.pandas_udf("bigint")
    def place(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(columns), bits))

    return rows.withColumn("curve_index", place(*map(cell, dimensions)))


def curve_shards(rows: DataFrame, dimensions: list[str], ties: list[str], shards: int, bits: int = 5) -> DataFrame:
    """Adds ``curve_index``, ``shard`` (from 0) and ``slot``, the place in the shard (from 0).

    Shards are runs of the curve whose row counts differ by one at most. Rows of
    the same cell are ordered by ``ties``; rows that are alike there too may
    stand either way. Older columns of the new names are replaced. No row gets
    lost, whatever is null.
    """
    placed = curve_order(rows.drop("curve_index", "shard", "slot"), dimensions, bits)
    ordered = dense_ordinal(placed, ["curve_index", *ties], "_place")
    total = F.lit(ordered.count())
    shard = F.floor(F.col("_place") * shards / total)
    start = F.ceil(F.col("shard") * total / shards)
    return ordered.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - start).drop("_place")
