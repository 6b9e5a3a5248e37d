"""Words of Arrow text columns as numpy arrays.

A batch of texts is handled as one byte buffer: word boundaries and word hashes
come from array arithmetic over that buffer, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Small enough for the arrays over a chunk to stay in the processor's cache.
CHUNK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of words made of ASCII letters, digits and everything beyond ASCII (after lower-casing A-Z).
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isdigit() or "a" <= chr(b) <= "z" for b in range(256)])
#: Bytes of words cut at ASCII white space only.
SPACED = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are text i's words; a word is ``data[start:end]``, and no words touch.

    Text i itself is ``data[offsets[i]:offsets[i + 1] - 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; a longer text makes a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in UTF-8, each followed by one space, and where each begins; null counts as empty."""
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), space, nothing)
    _, offsets, data = ended.buffers()
    offsets = np.frombuffer(offsets, np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if len(ended) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def words(texts: pa.Array, kind: np.ndarray, lower: bool = True) -> Words:
    """Words of each text, A-Z lower-cased unless ``lower`` is false; ``kind`` says which bytes belong to words."""
    data, offsets = buffer(texts)
    data = _LOWER[data] if lower else data
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = kind[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def hashes(found: Words) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial over its bytes, modulo 2^64, then mixed."""
    global _powers
    n = len(found.data) + 1
    if len(_powers[0]) < n:
        up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    total = np.zeros(n, np.uint64)
    np.cumsum((found.data + np.uint64(1)) * _powers[0][:n - 1], out=total[1:])
    value = (total[found.ends] - total[found.starts]) * _powers[1][found.starts]
    return mixed(value)


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings ``data[start:end]``."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts, dtype=np.int64)))
    cut = data[ranges(starts, ends - starts)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(cut)).cast(pa.string())


def joined(found: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, with one space between them; ``keep`` has a flag for each word."""
    kept = np.flatnonzero(keep)
    text = np.searchsorted(found.first, kept, side="right")
    last = np.append(text[1:] != text[:-1], True)[:len(kept)]
    data, edges = found.data.copy(), np.zeros(len(found.data) + 1, np.int8)
    data[found.ends] = 32  # a word takes the byte after it along, unless it is the last
    edges[found.starts[kept]] += 1
    edges[found.ends[kept] + 1 - last] -= 1
    taken = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    offsets = np.concatenate(([0], np.cumsum(taken, dtype=np.int64)))[found.offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[taken])).cast(pa.string())


def mixed(value: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that any of their bits can serve as a hash."""
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each pair, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
