"""Passages of benchmark items inside training documents.

Each task cuts its documents into shards, builds an FM-index over a shard's
words and looks up all benchmark windows in it by backward search. A word that
no benchmark window uses can't lie inside an occurrence, so the index holds only
the stretches between such words, which is exact and keeps it small. Nothing is
shuffled; the benchmark is sent to the tasks in blocks of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.fm_index import FMIndex
from marketlens.llm.text import ALPHANUMERIC, chunks, hashes, ranges, words

SPAN = "struct<start_word:bigint,end_word:bigint,start:bigint,end:bigint>"
RESULT = f"n_words bigint, spans array<{SPAN}>, item_ids array<string>"
_SPAN = pa.struct([(name, pa.int64()) for name in ("start_word", "end_word", "start", "end")])


class Windows(NamedTuple):
    """The windows of one block of benchmark items; words are numbered from 2 in the order of ``vocabulary``."""

    vocabulary: np.ndarray
    shortest: np.ndarray  # by word number: the shortest window that begins with the word
    patterns: list[np.ndarray]  # one matrix for each window length
    items: np.ndarray  # rows of (window, position in ids); windows are numbered through all matrices
    ids: list


def item_windows(ids: list, texts: list, size: int) -> Windows:
    found = words(pa.array(texts, pa.string()), ALPHANUMERIC)
    vocabulary, number = np.unique(hashes(found), return_inverse=True)
    number, count = number.astype(np.int64) + 2, np.diff(found.first)
    shortest = np.full(len(vocabulary) + 2, np.iinfo(np.int64).max // 2)
    patterns, items, so_far = [], [], 0
    for length in np.unique(np.minimum(count, size))[::-1]:
        own = np.flatnonzero(np.minimum(count, size) == length)
        if not length:
            continue
        each = count[own] - length + 1
        rows = number[ranges(found.first[own], each)[:, None] + np.arange(length)]
        unique, which = np.unique(rows, axis=0, return_inverse=True)
        patterns.append(unique)
        np.minimum.at(shortest, unique[:, 0], length)
        items.append(np.column_stack((which.ravel() + so_far, np.repeat(own, each))))
        so_far += len(unique)
    return Windows(vocabulary, shortest, patterns, np.unique(np.concatenate(items), axis=0) if items else np.empty((0, 2), np.int64), ids)


class Candidates(NamedTuple):
    """Words that may lie in an occurrence; a row with number 1 ends each stretch of neighbours."""

    number: np.ndarray
    text: np.ndarray
    word: np.ndarray  # ordinal in its text
    start: np.ndarray  # in characters
    end: np.ndarray


def _candidates(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, Candidates]:
    """The word count of each text, and the stretches of benchmark words that are long enough for a window."""
    found = words(texts, ALPHANUMERIC)
    value, count = hashes(found), np.diff(found.first)
    at = np.minimum(np.searchsorted(windows.vocabulary, value), max(0, len(windows.vocabulary) - 1))
    known = np.flatnonzero(windows.vocabulary[at] == value) if len(windows.vocabulary) else at[:0]
    if not len(known):
        return count, Candidates(*np.zeros((5, 0), np.int64))
    text = np.searchsorted(found.first, known, side="right") - 1
    begins = np.flatnonzero(np.concatenate(([True], (np.diff(known) > 1) | (np.diff(text) > 0))))
    length = np.diff(np.append(begins, len(known)))
    fits = np.arange(len(known)) + windows.shortest[at[known] + 2] <= np.repeat(begins + length, length)
    keep = np.logical_or.reduceat(fits, begins)
    begins, length = begins[keep], length[keep]
    taken = ranges(begins, length + 1)
    closing = np.cumsum(length + 1) - 1
    taken[closing] -= 1
    word, text = known[taken], text[taken]
    number = at[word] + 2
    number[closing] = 1
    characters = np.concatenate(([0], np.cumsum(found.data & 0xC0 != 0x80)))
    before = characters[found.offsets[text]]
    return count, Candidates(number, text, word - found.first[text], characters[found.starts[word]] - before, characters[found.ends[word]] - before)


def _merged(text: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the same text that overlap or touch, joined; ``span`` has the fields of SPAN as columns."""
    order = np.lexsort((span[:, 0], text))
    text, span = text[order], span[order]
    far = span[:, 1].max(initial=0) + 2
    reach = np.maximum.accumulate(text * far + span[:, 1])
    begins = np.flatnonzero(np.concatenate(([True], text[1:] * far + span[1:, 0] > reach[:-1]))) if len(text) else np.empty(0, np.int64)
    if not len(begins):
        return text, span
    return text[begins], np.column_stack((span[begins, 0], np.maximum.reduceat(span[:, 1], begins), span[begins, 2], np.maximum.reduceat(span[:, 3], begins)))


def _lists(text: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), values)


def _search(shard: list[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    """The shard's rows with RESULT, joined with what an earlier block of items has found."""
    table = pa.Table.from_batches(shard).combine_chunks()
    n, counts, parts, so_far = table.num_rows, [], [], 0
    for batch in shard:
        count, part = _candidates(batch["text"], windows)
        counts.append(count)
        parts.append(part._replace(text=part.text + so_far))
        so_far += batch.num_rows
    words_ = Candidates(*map(np.concatenate, zip(*parts)))
    texts, spans, hits = [np.empty(0, np.int64)], [np.empty((0, 4), np.int64)], [np.empty((0, 2), np.int64)]
    index, so_far = FMIndex(words_.number) if len(words_.number) else None, 0
    for patterns in windows.patterns if index else []:
        low, high = index.search(patterns)
        begin = index.locate(low, high)
        end = begin + patterns.shape[1] - 1
        texts.append(words_.text[begin])
        spans.append(np.column_stack((words_.word[begin], words_.word[end] + 1, words_.start[begin], words_.end[end])))
        hits.append(np.column_stack((words_.text[begin], np.repeat(np.arange(len(low)) + so_far, high - low))))
        so_far += len(patterns)
    if "spans" in table.column_names:
        old = table["spans"].combine_chunks()
        texts.append(np.repeat(np.arange(n), old.value_lengths().to_numpy()))
        spans.append(np.column_stack([old.flatten().field(i).to_numpy() for i in range(4)]))
    text, span = _merged(np.concatenate(texts), np.concatenate(spans))

    hit = np.unique(np.concatenate(hits), axis=0)
    first = np.searchsorted(windows.items[:, 0], np.arange(so_far + 1))
    each = np.diff(first)[hit[:, 1]]
    pairs = np.unique(np.column_stack((np.repeat(hit[:, 0], each), windows.items[ranges(first[hit[:, 1]], each), 1])), axis=0)
    named = {(doc, windows.ids[item]) for doc, item in pairs.tolist() if windows.ids[item] is not None}
    if "item_ids" in table.column_names:
        named |= {(doc, item) for doc, items in enumerate(table["item_ids"].to_pylist()) for item in items}
    named = sorted(named)
    result = {
        "n_words": pa.array(np.concatenate(counts), pa.int64()),
        "spans": _lists(text, pa.StructArray.from_arrays([pa.array(c) for c in span.T], fields=list(_SPAN)), n),
        "item_ids": _lists(np.array([doc for doc, _ in named], np.int64), pa.array([item for _, item in named], pa.string()), n),
    }
    table = table.select([name for name in table.column_names if name not in result])
    for name, column in result.items():
        table = table.append_column(name, column)
    yield from table.to_batches(max_chunksize=2000)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, block_bytes: int = 8 << 20, shard_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with the passages of their ``text`` that also stand in ``items`` (item_id, text).

    Words are runs of letters and digits, A-Z in lower case. ``window``
    successive words of an item make a window, as do all words of a shorter
    item. New columns: ``n_words``; ``spans``, the stretches covered by windows
    that occur in the text, merged, in words and in characters (0-based, end
    exclusive); ``item_ids``, the items with an occurring window, sorted as
    strings. Older columns of these names are replaced.

    Null and empty texts have no words and no spans. Repeated documents each get
    their result; repeated items count once; an item without an id marks words
    but isn't listed. Items are sent to the tasks in blocks of about
    ``block_bytes``; a further block is a further pass over the documents.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string"), "text").where("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text") + 32), F.lit(0))).first()[0]
    n_blocks = max(1, -(-total // block_bytes))
    found = docs.drop("n_words", "spans", "item_ids")
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(item_windows([r[0] for r in rows], [r[1] for r in rows], window))

        def search(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            shard, size = [], 0
            for batch in chunks(batches):
                shard.append(batch)
                size += batch["text"].nbytes
                if size >= shard_bytes:
                    yield from _search(shard, windows.value)
                    shard, size = [], 0
            if shard:
                yield from _search(shard, windows.value)

        found = found.mapInArrow(search, ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in found.schema if f.name not in ("n_words", "spans", "item_ids")), RESULT]))
    return found


def judged(found: DataFrame, share: int = 20) -> DataFrame:
    """Adds ``n_hit``, the words in spans, and ``contaminated``: at least one of every ``share`` words is hit."""
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end_word"] - span["start_word"])
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))
