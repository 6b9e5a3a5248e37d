"""Training sequences filled with documents that share rare tokens.

Documents with the same heaviest tokens are brought together from the whole corpus
and indexed in shards: inverted indexes with BM25 weights, whose document frequencies
cover all documents. The document that opens a sequence is the query, and the unused
documents nearest to it fill the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import ranges
from marketlens.llm.tokens import binary, load, tokenised
from marketlens.sources.sinks import store_parquet

SATURATION, LENGTH_SHARE = 1.2, 0.75


def _terms(flat: np.ndarray, lengths: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, token and count of each distinct token of each document, in this order."""
    # The narrowest integers that hold every key are the quickest to sort.
    kind = np.min_scalar_type((len(lengths) + 1) * vocabulary)
    key = np.repeat(np.arange(len(lengths), dtype=kind) * kind.type(vocabulary), lengths) + flat.astype(kind, copy=False)
    key.sort()
    begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    doc, token = np.divmod(key[begins].astype(np.int64), vocabulary)
    return doc, token, np.diff(np.append(begins, len(key)))


class Weights:
    """BM25 weights over the whole corpus, from the number of documents that hold each token."""

    def __init__(self, frequency: np.ndarray, documents: int, ids: int):
        self.shared = frequency > 1
        self.rarity = np.log1p((documents - frequency + 0.5) / (frequency + 0.5))
        self.mean_length = ids / max(1, documents)

    def of(self, doc: np.ndarray, token: np.ndarray, count: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        length = 1 - LENGTH_SHARE + LENGTH_SHARE * lengths / self.mean_length
        return (self.rarity[token] * count * (SATURATION + 1) / (count + SATURATION * length[doc])).astype(np.float32)


def meeting_place(flat: np.ndarray, lengths: np.ndarray, weights: Weights) -> np.ndarray:
    """A number for each document that names its two heaviest tokens, of those that other documents hold too."""
    doc, token, count = _terms(flat, lengths, len(weights.rarity))
    # Positive floats are in the order of their bits, so the largest of these numbers ends with the heaviest token.
    key = np.where(weights.shared[token], weights.of(doc, token, count, lengths).view(np.uint32).astype(np.int64) << 32 | token, 0)
    first = np.searchsorted(doc, np.arange(len(lengths)))
    heaviest = np.maximum.reduceat(key, first)
    key[key == heaviest[doc]] = 0
    return (heaviest & 0xFFFFFFFF) << 32 | np.maximum.reduceat(key, first) & 0xFFFFFFFF


class Index:
    """BM25 postings of one shard, with a whole row of weights for each token that a sixteenth of its documents hold."""

    def __init__(self, flat: np.ndarray, lengths: np.ndarray, weights: Weights):
        doc, token, count = _terms(flat, lengths, len(weights.rarity))
        self.own, self.own_first = token, np.searchsorted(doc, np.arange(len(lengths) + 1))
        order = np.argsort(token.astype(np.uint32), kind="stable")
        self.doc, self.weight = doc[order], weights.of(doc, token, count, lengths)[order]
        self.first = np.searchsorted(token[order], np.arange(len(weights.rarity) + 1))
        self.free = np.ones(len(lengths), np.float32)
        common = np.flatnonzero(np.diff(self.first) * 16 > len(lengths))
        self.row = np.full(len(weights.rarity), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(lengths)), np.float32)
        held = self.row[token] >= 0
        self.rows[self.row[token[held]], doc[held]] = weights.of(doc[held], token[held], count[held], lengths)

    def neighbours(self, doc: int, most: int = 64) -> list[int]:
        """The ``most`` unused documents nearest to ``doc``, nearest first."""
        tokens = self.own[self.own_first[doc]:self.own_first[doc + 1]]
        row = self.row[tokens]
        rare = tokens[row < 0]
        entries = ranges(self.first[rare], self.first[rare + 1] - self.first[rare])
        score = np.bincount(self.doc[entries], self.weight[entries], minlength=len(self.free))
        score = (score + self.rows[row[row >= 0]].sum(axis=0)) * self.free
        top = np.argpartition(-score, most)[:most] if len(score) > most else np.arange(len(score))
        top = top[np.lexsort((top, -score[top]))]
        return top[score[top] > 0].tolist()


def reading_order(index: Index, lengths: np.ndarray, window: int) -> np.ndarray:
    """All documents, so that those which share a window are neighbours of the one that opens it."""
    order, queue, seed, filled, next_free = [], [], None, 0, 0
    while len(order) < len(lengths):
        if not queue and seed is not None:
            queue = index.neighbours(seed)[::-1]
        if queue:
            doc = queue.pop()
        else:
            while not index.free[next_free]:
                next_free += 1
            doc, seed = next_free, None
        index.free[doc] = 0
        order.append(doc)
        filled += int(lengths[doc])
        if seed is None or filled >= window:  # this document opens a window or runs on into the next
            seed, queue = doc, []
        filled %= window
    return np.array(order, np.int64)


def _cuts(total: int, window: int) -> np.ndarray:
    """Where sequences begin: every ``window`` ids, and the rest in powers of two, so that none needs padding."""
    begins = list(range(0, total, window))
    rest = total % window
    while rest & (rest - 1):
        begins.append(begins[-1] + (1 << rest.bit_length() - 1))
        rest = total - begins[-1]
    return np.array(begins, np.int64)


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end: int = 1, shard_tokens: int = 4_000_000) -> DataFrame:
    """The pieces of ``docs (doc_id, text)`` that fill sequences of at most ``window`` token ids.

    A row for each piece: doc_id; ``start``, the ids of its document before it;
    ``length``; ``ids``, little-endian unsigned 32-bit; ``doc_tokens``;
    ``sequence_id``; ``offset``, its place there. Each document is closed by the
    id ``end``, so a null or empty text is that id alone, and each id lies in one
    piece. A document that overruns a sequence goes on in the next. All sequences
    are full, but for the last of each shard, whose lengths are powers of two.
    A shard holds about ``shard_tokens`` ids, which bounds a task's memory.

    Repeated rows and null ids are packed like others. ``tokenizer`` is the path
    of the vocabulary, at the same place on every machine.
    """
    spark = docs.sparkSession
    stored = store_parquet(spark, tokenised(docs, tokenizer, end), "token_ids")
    coding = load(tokenizer)
    kind, vocabulary = coding.type, max(len(coding.spaced), end + 1)

    def rows(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Ids, lengths and all tokens of about ``limit`` tokens' worth of documents at a time."""
        names, ids, held = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                names.append(part["doc_id"])
                ids += part["ids"].to_pylist()
                held += part["ids"].nbytes // kind.itemsize
                if held >= limit:
                    yield pa.concat_arrays(names), np.array([len(x) for x in ids]) // kind.itemsize, np.frombuffer(b"".join(ids), kind)
                    names, ids, held = [], [], 0
        if ids:
            yield pa.concat_arrays(names), np.array([len(x) for x in ids]) // kind.itemsize, np.frombuffer(b"".join(ids), kind)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many documents each token occurs; token -1 has the documents, -2 all ids."""
        total, documents, ids = np.zeros(vocabulary, np.int64), 0, 0
        for _, lengths, flat in rows(batches, 1_000_000):
            total += np.bincount(_terms(flat, lengths, vocabulary)[1], minlength=vocabulary)
            documents, ids = documents + len(lengths), ids + len(flat)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, [-1, -2])), pa.array(np.append(total[seen], [documents, ids]))], ["token", "n"])

    counts = dict(map(tuple, stored.mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n")).collect()))
    documents, ids = counts.pop(-1, 0), counts.pop(-2, 0)
    frequency = np.zeros(vocabulary)
    frequency[list(counts)] = list(counts.values())
    weights = Weights(frequency, documents, ids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.frombuffer(b"".join(batch["ids"].to_pylist()), kind)
            lengths = pc.binary_length(batch["ids"]).to_numpy() // kind.itemsize
            yield batch.append_column("near", pa.array(meeting_place(flat, lengths, weights)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for names, lengths, flat in rows(batches, 2 * shard_tokens):
            order = reading_order(Index(flat, lengths, weights), lengths, window)
            source = np.cumsum(lengths) - lengths
            lengths = lengths[order]
            begins = np.cumsum(lengths) - lengths
            flat = flat[ranges(source[order], lengths)].astype("<u4")
            sequences = _cuts(len(flat), window)
            piece = np.union1d(begins, sequences)
            doc, own = np.searchsorted(begins, piece, side="right") - 1, np.searchsorted(sequences, piece, side="right") - 1
            size = np.diff(np.append(piece, len(flat)))
            table = pa.table({
                "doc_id": names.take(pa.array(order[doc])), "start": piece - begins[doc], "length": size,
                "ids": binary(flat, piece),
                "doc_tokens": lengths[doc], "sequence_id": own + sequence, "offset": piece - sequences[own]})
            sequence += len(sequences)
            yield from table.to_batches(max_chunksize=4000)

    name = stored.schema["doc_id"].dataType.simpleString()
    placed = stored.mapInArrow(place, f"doc_id {name}, ids binary, near bigint")
    shards = placed.repartitionByRange(ids // shard_tokens + 1, "near", "doc_id").sortWithinPartitions("near", "doc_id", "ids")
    return shards.mapInArrow(fill, f"doc_id {name}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
