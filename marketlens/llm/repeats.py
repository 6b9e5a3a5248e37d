"""Passages that stand earlier in the corpus already, found with suffix automata.

A window of words belongs to its anchor: the few successive words in it with the
smallest hash. Equal windows have equal anchors, so anchors say which parts of the
documents have to be compared. Only pieces whose anchor occurs more than once are
cut out of the texts. All pieces with one anchor meet in one place, where an
automaton takes them in document order and tells for each word how long a stretch
up to it has occurred before.

No automaton is broadcast: every document is a reference for all later ones, so
together they grow with the corpus. Equal pieces are reduced to one before they are
sent, and pieces of a crowded anchor are cut further, into single windows that go to
places of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import with_text_columns
from marketlens.llm.suffix_automaton import SuffixAutomaton
from marketlens.llm.text import SPACED, Words, chunks, hashes, joined, mixed, ranges, slices, words

#: Words of an anchor.
ANCHOR = 6
PIECE = "key bigint, doc_id bigint, mark bigint, first bigint, windows bigint, passage string"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NO_ID = np.iinfo(np.int64).min


def _stretch_hashes(value: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` successive words."""
    total = np.zeros(max(0, len(value) - size + 1), np.uint64)
    for k in range(size):
        total = total * _STEP + value[k:len(total) + k]
    return mixed(total)


def text_anchors(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first window, number of windows, anchor) of all stretches of windows with one anchor in one place."""
    count = np.diff(found.first)
    fits = np.maximum(count - size + 1, 0)
    window, text = ranges(found.first[:-1], fits), np.repeat(np.arange(len(count)), fits)
    least, width, span = _stretch_hashes(hashes(found), ANCHOR), 1, size - ANCHOR + 1
    place = np.arange(len(least))

    def lower(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        later = least[right] < least[left]
        return np.where(later, least[right], least[left]), np.where(later, place[right], place[left])

    while 2 * width <= span:
        left = np.arange(max(0, len(least) - width))
        least, place = lower(left, left + width)
        width *= 2
    anchor, place = lower(window, window + span - width)
    begins = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])))[:len(place)])
    return text[begins], window[begins] - found.first[text[begins]], np.diff(np.append(begins, len(window))), anchor[begins].view(np.int64)


def _anchors(docs: DataFrame, size: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            text, first, _, anchor = text_anchors(words(batch["text"], SPACED, lower=False), size)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(text)), batch["mark"].take(pa.array(text)), pa.array(anchor), pa.array(first)],
                                             ["doc_id", "mark", "anchor", "first"])

    return docs.mapInArrow(find, "doc_id bigint, mark bigint, anchor bigint, first bigint")


def _pieces(docs: DataFrame, size: int) -> DataFrame:
    """PIECE rows of ``docs`` with ``wanted``, the first windows of pieces: twice the number, and 1 if the anchor is crowded.

    Of equal pieces in a batch only the earliest keeps its words; the others are
    repeats for certain and say so by having none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=8 << 20):
            found = words(batch["text"], SPACED, lower=False)
            wanted = batch["wanted"].flatten().to_numpy()
            text, first, crowded = np.repeat(np.arange(batch.num_rows), batch["wanted"].value_lengths().to_numpy()), wanted // 2, wanted % 2 == 1
            own_text, own_first, windows, anchor = text_anchors(found, size)
            far = own_first.max(initial=0) + 1
            at = np.searchsorted(own_text * far + own_first, text * far + first)
            windows, key = windows[at], anchor[at]
            each = np.where(crowded, windows, 1)
            within = ranges(np.zeros_like(each), each)
            text, key, crowded, first, windows = (np.repeat(x, each) for x in (text, key, crowded, first, windows))
            first, windows = first + within, np.where(crowded, 1, windows)
            begin = found.first[text] + first
            key[crowded] = _stretch_hashes(hashes(found), size)[begin[crowded]].view(np.int64)
            passage = slices(found.data, found.starts[begin], found.ends[begin + windows + size - 2])

            code = passage.dictionary_encode().indices.to_numpy()
            doc, mark = batch["doc_id"].fill_null(_NO_ID).to_numpy()[text], batch["mark"].to_numpy()[text]
            order = np.lexsort((first, mark, doc, code))
            place = np.column_stack((code, doc, mark, first))[order]
            own = order[np.concatenate(([True], (place[1:] != place[:-1]).any(axis=1)))[:len(order)]]  # repeated rows count once
            later = np.concatenate(([False], np.diff(code[own]) == 0))[:len(own)]
            new, known = own[~later], own[later]
            # Certain repeats that follow each other in a text become one row.
            known = known[np.lexsort((first[known], text[known]))]
            end = first[known] + windows[known]
            apart = np.concatenate(([True], (text[known][1:] != text[known][:-1]) | (first[known][1:] != end[:-1])))[:len(known)]
            known, end = known[apart], end[np.append(apart[1:], True)[:len(apart)]]
            rows, length = np.concatenate((new, known)), np.concatenate((windows[new], end - first[known]))
            texts = pa.concat_arrays([passage.take(pa.array(new)), pa.nulls(len(known), pa.string())])
            columns = [pa.array(key[rows]), batch["doc_id"].take(pa.array(text[rows])), pa.array(mark[rows]), pa.array(first[rows]), pa.array(length), texts]
            yield from pa.Table.from_arrays(columns, ["key", "doc_id", "mark", "first", "windows", "passage"]).to_batches(max_chunksize=20_000)

    return docs.mapInArrow(cut, PIECE)


def _repeated(pieces: DataFrame, size: int) -> DataFrame:
    """(doc_id, mark, start, end) of stretches of windows that stand earlier; pieces are taken in document order for each key."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, automaton, before = None, None, None
        for batch in batches:
            whole = batch["passage"].is_null().to_numpy(zero_copy_only=False)
            first = batch["first"].to_numpy()
            rows, starts = [np.flatnonzero(whole)], [first[whole]]
            ends = [first[whole] + batch["windows"].to_numpy()[whole] + size - 1]
            found = words(batch["passage"], SPACED, lower=False)
            symbols, bounds = hashes(found).tolist(), found.first.tolist()
            places = list(zip(*(batch[name].to_pylist() for name in ("key", "doc_id", "mark", "first"))))
            for row in np.flatnonzero(~whole).tolist():
                if places[row] == before:  # a repeated row
                    continue
                before = places[row]
                if before[0] != current:
                    current, automaton = before[0], SuffixAutomaton()
                seen = np.array(automaton.add(symbols[bounds[row]:bounds[row + 1]]))
                edges = np.flatnonzero(np.diff(np.concatenate(([False], seen >= size, [False]))))
                rows.append(np.full(len(edges) // 2, row))
                starts.append(first[row] + edges[::2] - size + 1)
                ends.append(first[row] + edges[1::2])
            rows = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(rows), batch["mark"].take(rows), pa.array(np.concatenate(starts)), pa.array(np.concatenate(ends))],
                                             ["doc_id", "mark", "start", "end"])

    dealt = pieces.repartition("key").sortWithinPartitions("key", "doc_id", "mark", "first")
    return dealt.mapInArrow(match, "doc_id bigint, mark bigint, start bigint, end bigint")


def remove_repeats(docs: DataFrame, size: int = 20, crowd: int = 10_000) -> DataFrame:
    """``docs`` with ``kept``, the words of ``text`` that are in no passage that stands earlier, too.

    A passage is ``size`` successive words, cut at ASCII white space. It stands
    earlier if the same words begin in a document with a smaller ``doc_id``, or
    further left in the same one. All its words go, whatever happens to the earlier
    place. ``kept`` has one space between words; ``n_words`` and ``n_removed`` count
    those of the text and those that are gone. An anchor in more than ``crowd``
    places is cut into single windows; this changes nothing in the result.

    Null and blank texts have no words. A null id comes before all others. Rows with
    one id and different texts are ordered by a checksum of the text; rows that agree
    in both count as one document and get the same result. Older columns of these
    names are replaced.
    """
    mark = "_text_checksum_"
    repeated_ids = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    docs = docs.withColumn(mark, F.crc32(F.coalesce("text", F.lit(""))) if repeated_ids else F.lit(0).cast("bigint"))
    texts = docs.select("doc_id", "text", F.col(mark).alias("mark"))  # in this order both joins can share one shuffle
    anchors = _anchors(texts, size)
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1")
    wanted = (anchors.join(shared, "anchor").groupBy("doc_id", "mark")
              .agg(F.collect_list(2 * F.col("first") + (F.col("places") > crowd).cast("bigint")).alias("wanted")))
    hits = _repeated(_pieces(_with(texts, "mark", wanted, "inner"), size), size)
    spans = hits.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "end")).alias("_repeats_"))
    return _without(_with(docs, mark, spans, "left"), "_repeats_").drop(mark, "_repeats_")


def _with(docs: DataFrame, mark: str, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with what was found for their ids and checksums."""
    found = found.select(F.col("doc_id").alias("_id_"), F.col("mark").alias("_mark_"), found.columns[-1])
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id_")) & (F.col(mark) == F.col("_mark_")), how).drop("_id_", "_mark_")


def _without(docs: DataFrame, spans: str) -> DataFrame:
    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        found = words(batch["text"], SPACED, lower=False)
        listed = batch[spans]
        text = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(listed), 0).to_numpy())
        edges, span = np.zeros(len(found.starts) + 1, np.int64), listed.flatten()
        np.add.at(edges, found.first[text] + span.field("start").to_numpy(), 1)
        np.add.at(edges, found.first[text] + span.field("end").to_numpy(), -1)
        removed = np.cumsum(edges[:-1]) > 0
        total = np.concatenate(([0], np.cumsum(removed)))[found.first]
        return [pa.array(np.diff(found.first), pa.int64()), pa.array(np.diff(total), pa.int64()), joined(found, ~removed)]

    return with_text_columns(docs, "n_words bigint, n_removed bigint, kept string", work, ("text", spans))
