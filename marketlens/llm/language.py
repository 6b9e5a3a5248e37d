"""Language by hyperdimensional profiles of letter trigrams.

Every letter has a random vector of +1 and -1. A trigram's vector binds those of
its letters, permuted by their place; a text's vector is the sum over its
trigrams, and a language's profile the sum over its texts. A text has the
language whose profile is nearest by cosine.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import buffer, chunks

DIMENSIONS, SEED = 4096, 11
UNKNOWN = "und"
#: Texts of LETTERS letters or more in a language without a profile rarely have a cosine of FLOOR; shorter known ones have less.
FLOOR, LETTERS = 0.3, 160
_BITS = 21  # of a code point


class Profiles(NamedTuple):
    """Unit vectors of the languages, one in each row."""

    languages: list[str]
    vectors: np.ndarray


@functools.cache
def _folded() -> np.ndarray:
    """For each code point, its lower-case letter, or 0 if it is no letter."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = 32
    letters = points.tobytes().decode("utf-32-le")
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in letters], np.int64)


@functools.cache
def _letter(point: int) -> np.ndarray:
    return np.random.default_rng((SEED, point)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _bound(grams: np.ndarray) -> np.ndarray:
    """The vector of each trigram."""
    vectors = np.ones((len(grams), DIMENSIONS), np.int8)
    for place in range(3):
        points, which = np.unique(grams >> _BITS * place & (1 << _BITS) - 1, return_inverse=True)
        vectors *= np.array([np.roll(_letter(int(p)), place) for p in points])[which]
    return vectors


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, trigram and count, ordered by text: one trigram around each letter, with 0 for what is no letter."""
    data, offsets = buffer(texts)
    begins = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))[offsets]
    letters = _folded()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    padded = np.concatenate(([0], letters, [0]))
    at = np.flatnonzero(letters)
    alphabet = np.flatnonzero(np.bincount(padded))
    number = np.zeros(alphabet[-1] + 1, np.int64)
    number[alphabet] = np.arange(len(alphabet))
    padded, n = number[padded], len(alphabet)
    text = np.searchsorted(begins, at, side="right") - 1
    key = ((text * n + padded[at]) * n + padded[at + 1]) * n + padded[at + 2]
    key.sort()
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.empty(0, np.int64)
    count, key = np.diff(np.append(first, len(key))), key[first]
    gram = alphabet[key // n ** 2 % n] << 2 * _BITS | alphabet[key // n % n] << _BITS | alphabet[key % n]
    return key // n ** 3, gram, count


def learn_profiles(docs: DataFrame) -> Profiles:
    """Sums up the texts of each language of ``docs (text, lang)``; rows with a null in either teach nothing.

    Each task sends one vector for each language, so what is gathered depends on
    the number of languages only.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[int, int]] = {}
        for batch in chunks(batches):
            text, gram, count = trigrams(batch["text"])
            languages, which = np.unique(np.array(batch["lang"].to_pylist(), object), return_inverse=True)
            for i, language in enumerate(languages):
                own = which[text] == i
                grams, inverse = np.unique(gram[own], return_inverse=True)
                known = totals.setdefault(language, {})
                for g, c in zip(grams.tolist(), np.bincount(inverse, count[own]).tolist()):
                    known[g] = known.get(g, 0) + c
        for language, known in totals.items():
            total, grams, counts = np.zeros(DIMENSIONS), np.array(list(known), np.int64), np.array(list(known.values()), float)
            for start in range(0, len(grams), 2000):
                total += counts[start:start + 2000] @ _bound(grams[start:start + 2000])
            yield pa.RecordBatch.from_pydict({"lang": pa.array([language]), "total": pa.array([total])})

    parts = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(bundle, "lang string, total array<double>")
    sums = parts.select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("v")).select("lang", "v.total").orderBy("lang").collect()
    vectors = np.array([row.total for row in rows]).reshape(len(rows), DIMENSIONS)
    length = np.linalg.norm(vectors, axis=1)
    known = np.flatnonzero(length)
    return Profiles([rows[i].lang for i in known], vectors[known] / length[known, None])


def identify(docs: DataFrame, profiles: Profiles, remembered: int = 1_000_000) -> DataFrame:
    """``docs`` with ``lang_pred``, the language with the nearest profile, and ``lang_score``, the cosine (0 to 1).

    A null text, and one without letters, gets ``und`` and 0, as does every text
    if there are no profiles. Equal cosines go to the first language by name.
    Older columns of these names are replaced. The whole text counts. A task keeps the
    products of about ``remembered`` trigrams with the profiles for later texts.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, vectors = shared.value
        names = np.array([*languages, UNKNOWN], object)
        known, nearness = np.empty(0, np.int64), np.empty((0, len(languages)))
        for batch in chunks(batches):
            text, gram, count = trigrams(batch["text"])
            new = np.setdiff1d(gram, known)
            if len(known) + len(new) > remembered:  # start anew with the trigrams of this batch
                known, nearness, new = known[:0], nearness[:0], np.unique(gram)
            if len(new):  # a text's product with a profile is the sum of its trigrams' products
                more = [_bound(new[i:i + 2000]) @ vectors.T for i in range(0, len(new), 2000)]
                known, nearness = np.concatenate((known, new)), np.concatenate((nearness, *more))
                order = np.argsort(known)
                known, nearness = known[order], nearness[order]
            first = np.searchsorted(text, np.arange(batch.num_rows))
            has = np.flatnonzero(np.append(first[1:], len(text)) > first)
            best, score = np.full(batch.num_rows, len(languages)), np.zeros(batch.num_rows)
            if len(has) and len(languages):
                product = np.add.reduceat(nearness[np.searchsorted(known, gram)] * count[:, None], first[has])
                # Vectors of different trigrams are all but orthogonal, so their counts give the length of the sum.
                length = np.sqrt(DIMENSIONS * np.add.reduceat(count.astype(float) ** 2, first[has]))
                best[has] = product.argmax(axis=1)
                score[has] = np.clip(product.max(axis=1) / length, 0, 1)
            yield batch.append_column("lang_pred", pa.array(names[best], pa.string())).append_column("lang_score", pa.array(score))

    return docs.mapInArrow(predict, docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema)


def recognised() -> Column:
    """Whether a text that ``identify`` saw is near enough to its profile to be in that language; the floor falls with the letters of a short one."""
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    return (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= FLOOR * F.least(F.lit(1.0), letters / LETTERS))
