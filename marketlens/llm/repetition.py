"""Stretches of a text that repeat the same few words over and over.

A run with period p that lasts for four periods holds a multiple of p within its
first p words, and the words at the next three multiples are the same. So each
period is looked for on its own grid of places, n + n/2 + n/3 ... of them in all.
How far a run reaches from there is answered by an index over sampled suffixes,
built over the texts that have such places only. Texts don't depend on each other,
so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.cover_index import CoverIndex, alike
from marketlens.llm.frames import with_text_columns
from marketlens.llm.text import SPACED, Words, hashes, joined, ranges, words

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
#: Symbols compared one by one before the index is asked.
NEAR = 36
#: Places handled at once.
MOST = 1 << 20


def _grid(sequence: np.ndarray, longest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) wherever ``repeats`` successive multiples of a period hold the same word."""
    places, periods, held = [], [], 0
    for period in range(1, longest // repeats + 1):
        column = sequence[::period]
        equal = column[1:] == column[:-1]
        lasting = equal[:len(equal) - repeats + 2].copy()
        for later in range(1, repeats - 1):
            lasting &= equal[later:len(lasting) + later]
        found = np.flatnonzero(lasting)
        if len(found):
            places.append(found * period)
            periods.append(np.full(len(found), period))
            held += len(found)
        if held >= MOST:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def text_runs(found: Words, repeats: int = 4, shortest: int = 6) -> np.ndarray:
    """Rows of (text, start, length, period) in this order: the longest stretches of words with a period.

    A stretch counts if it lasts for ``repeats`` of its smallest period and has
    ``shortest`` words.
    """
    count = np.diff(found.first)
    n, begin = len(count), found.first[:-1] + np.arange(len(count))
    # Each text ends with a symbol of its own, so nothing reads on into the next text.
    sequence = np.zeros(len(found.starts) + n, np.uint64)
    sequence[begin + count] = np.arange(n)
    sequence[np.arange(len(found.starts)) + np.repeat(np.arange(n), count)] = hashes(found)
    open_ = []
    for place, period in _grid(sequence, count.max(initial=0), repeats):
        needed = np.minimum((repeats - 2) * period + 1, NEAR)
        fits = alike(sequence, place, place + period, NEAR) >= needed
        open_.append(np.column_stack((place[fits], period[fits])))
    open_ = np.concatenate(open_) if open_ else np.empty((0, 2), np.int64)
    if not len(open_):
        return np.empty((0, 4), np.int64)

    text = np.searchsorted(begin, open_[:, 0], side="right") - 1
    own = np.unique(text)
    moved = np.cumsum(count[own] + 1) - count[own] - 1
    index = CoverIndex(sequence[ranges(begin[own], count[own] + 1)])
    at = np.searchsorted(own, text)
    place, period = open_[:, 0] - begin[text] + moved[at], open_[:, 1]
    reach = index.extension(place, place + period)
    lasts = reach > (repeats - 2) * period
    place, period, end = place[lasts], period[lasts], (place + period + reach)[lasts]
    # A run that holds several places of its grid counts from the first.
    order = np.lexsort((place, end, period))
    place, period, end = place[order], period[order], end[order]
    first = np.concatenate(([True], (np.diff(period) != 0) | (np.diff(end) != 0)))[:len(place)]
    place, period, end = place[first], period[first], end[first]

    low, high = np.maximum(place - period, -1), place.copy()  # the run begins after low, and at high at the latest
    while (wide := np.flatnonzero(high - low > 1)).size:
        middle = (low[wide] + high[wide]) // 2
        joins = index.extension(middle, middle + period[wide]) >= place[wide] - middle
        high[wide] = np.where(joins, middle, high[wide])
        low[wide] = np.where(joins, low[wide], middle)
    length = end - high
    order = np.lexsort((period, length, high))
    order = order[(length >= np.maximum(shortest, repeats * period))[order]]
    start, length, period = high[order], length[order], period[order]
    # Multiples of a period give the same stretch again.
    smallest = np.concatenate(([True], (np.diff(start) != 0) | (np.diff(length) != 0)))[:len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    at = np.searchsorted(moved, start, side="right") - 1
    runs = np.column_stack((own[at], start - moved[at], length, period))
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def find_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """``docs`` with ``runs``, the periodic stretches of ``text``, and ``collapsed``, the text without repetitions.

    Words are cut at ASCII white space. A run is a stretch of words in which each
    equals the one ``period`` words before it, as far as that holds. It has at
    least ``repeats`` periods and ``shortest`` words, and is listed once, with its
    smallest period, as (start, length, period) in words from 0, by start, then
    period. ``collapsed`` keeps the first period of each run and the words outside
    of runs, with one space between them; a word stays only if no run drops it.

    Null and blank texts have no runs and an empty collapsed text. Rows don't
    depend on each other, so repeated ones get equal results. Older columns of
    these names are replaced.
    """

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        found = words(batch["text"], SPACED, lower=False)
        text, start, length, period = text_runs(found, repeats, shortest).T
        dropped = np.zeros(len(found.starts) + 1, np.int64)
        np.add.at(dropped, found.first[text] + start + period, 1)
        np.add.at(dropped, found.first[text] + start + length, -1)
        runs = pa.StructArray.from_arrays([pa.array(column) for column in (start, length, period)], fields=list(_RUN))
        listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32()), runs)
        return [listed, joined(found, np.cumsum(dropped[:-1]) == 0)]

    return with_text_columns(docs, f"runs {RUNS}, collapsed string", work)


def run_digest(found: DataFrame) -> DataFrame:
    """The number of runs in each document, the one with the most periods, and digests of all runs and of the collapsed text.

    Takes the result of ``find_runs``. Of equally often repeated runs the first
    counts; exponents are compared exactly, as fractions. A document without runs
    has null in the fields of the longest one.
    """
    longest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.*",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
