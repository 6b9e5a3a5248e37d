"""Token ids of texts, by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from marketlens.llm.text import Words, buffer, chunks, hashes, ranges

#: How this vocabulary's texts are cut before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SLOTS = 1 << 22


class Tokenizer:
    """Encodes many texts, each distinct word once.

    A single space between other characters always starts a new token, so the
    piece from one such space to the next has the same ids in any text. The ids
    of pieces are kept in a hash table of bounded size, found by 64-bit hashes.
    Where a text holds ``END_OF_TEXT``, that string is one token, the last of the vocabulary.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: max(ranks.values()) + 1})
        self.type = np.dtype("<u2" if self.encoding.max_token_value < 1 << 16 else "<u4")
        self.spaced = np.zeros(self.encoding.max_token_value + 1, bool)
        self.spaced[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys, self.known = np.zeros(SLOTS, np.uint64), 0
        self.start, self.count = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
        self.ids, self.n_ids = np.zeros(1 << 20, self.type), 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or the free slot where it would go."""
        slot = (keys % np.uint64(SLOTS)).astype(np.int64)
        wrong = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != 0))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) % SLOTS
            held = self.keys[slot[wrong]]
            wrong = wrong[(held != keys[wrong]) & (held != 0)]
        return slot

    def _learn(self, keys: np.ndarray, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> None:
        """Encodes new pieces, all simple ones in one call: their only space comes first, and starts a token.

        Pieces that might hold ``END_OF_TEXT``, or end in white space, are encoded one by one.
        """
        size = ends - begins
        cut = data[ranges(begins, size)]
        marks = np.add.reduceat((cut == 32) | (cut == 60), np.cumsum(size) - size, dtype=np.int64)
        solid = _SOLID[data[ends - 1]] & ~_LEADS[data[ends - 2]] & ~_LEADS[data[ends - 3]]
        plain = (data[begins] == 32) & (marks == 1) & solid
        simple, other = np.flatnonzero(plain), np.flatnonzero(~plain)
        joined = np.array(self.encoding.encode_ordinary(cut[np.repeat(plain, size)].tobytes().decode()), self.type)
        count = np.zeros(len(keys), np.int64)
        count[simple] = np.diff(np.append(np.flatnonzero(self.spaced[joined]), len(joined)))
        single = [self.encoding.encode(data[a:b].tobytes().decode(), allowed_special="all") for a, b in zip(begins[other], ends[other])]
        count[other] = [len(ids) for ids in single]
        ids = np.concatenate((joined, np.array([i for ids in single for i in ids], self.type)))
        order = np.concatenate((simple, other))
        while self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.n_ids:self.n_ids + len(ids)] = ids
        keys, count = keys[order], count[order]
        start = np.cumsum(count) - count + self.n_ids
        self.n_ids, self.known = self.n_ids + len(ids), self.known + len(keys)
        while len(keys):
            slot, first = np.unique(self._slots(keys), return_index=True)
            self.keys[slot], self.start[slot], self.count[slot] = keys[first], start[first], count[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, start, count = keys[rest], start[rest], count[rest]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after the other, and how many each has; null counts as empty."""
        data, offsets = buffer(texts)
        first, last = offsets[:-1], offsets[1:] - 1
        space = np.flatnonzero(data == 32)
        space = space[(space > 2) & (space < len(data) - 1)]
        # Neighbours that are white space, or might be the ends of white space beyond ASCII, don't count.
        begin = np.zeros(len(data), bool)
        begin[space[_SOLID[data[space - 1]] & _SOLID[data[space + 1]] & ~_LEADS[data[space + 1]] & (data[space - 2] != 0xC2) & ~_LEADS[data[space - 3]]]] = True
        begin[last] = False
        begin[first[first < last]] = True
        begins = np.flatnonzero(begin)
        text = np.searchsorted(first, begins, side="right") - 1
        ends = np.minimum(np.append(begins[1:], len(data)), last[text])
        keys = np.maximum(hashes(Words(data, begins, ends, first, offsets)), np.uint64(1))
        if self.known > SLOTS // 3:
            self._forget()
        slot = self._slots(keys)
        new = np.flatnonzero(self.keys[slot] != keys)
        if len(new):
            new = new[np.unique(keys[new], return_index=True)[1]]
            self._learn(keys[new], data, begins[new], ends[new])
            slot = self._slots(keys)
        count = self.count[slot].astype(np.int64)
        total = np.concatenate(([0], np.cumsum(count)))
        return self.ids[ranges(self.start[slot], count)], np.diff(total[np.searchsorted(text, np.arange(len(texts) + 1))])


#: Bytes other than ASCII white space and separators; bytes that begin a white-space character beyond ASCII.
_SOLID = np.array([not chr(b).isspace() or b >= 0x80 for b in range(256)])
_LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


@functools.cache
def load(path: str) -> Tokenizer:
    return Tokenizer(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded(batches: Iterator[pa.RecordBatch], path: str, end: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch with all ids of its texts and how many each has; ``end`` closes every text, and a null one has nothing else."""
    tokenizer = load(path)
    for batch in chunks(batches):
        ids, count = tokenizer.encode(batch["text"])
        yield batch, np.insert(ids, np.cumsum(count), end), count + 1


def binary(data: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Cuts an array into binary values, one from each of ``begins`` to the next."""
    ends = np.append(begins, len(data)) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def tokenised(docs: DataFrame, path: str, end: int = 1) -> DataFrame:
    """``(doc_id, ids)``: the token ids of each text in little-endian integers of the vocabulary's ``type``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, count in encoded(batches, path, end):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], binary(ids, np.cumsum(count) - count)], ["doc_id", "ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")
