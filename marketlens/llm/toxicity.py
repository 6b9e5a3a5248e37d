"""Toxic documents by weak supervision.

Voters are words (a lexicon) and word beginnings (patterns) that labelled
documents show to be signs of toxicity. A generative model estimates from the
votes how accurate and how correlated the voters are, and so how likely each
document is toxic. A linear classifier learns from these likelihoods and scores
all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.simhash import one_of_each
from marketlens.llm.text import ALPHANUMERIC, chunks, hashes, mixed, words
from marketlens.sources.sinks import cut_lineage

#: Lengths in bytes of the word beginnings that can be patterns.
BEGINNINGS = (4, 5, 6, 7)

#: A voter's share of toxic documents, at least, among the labelled ones with its term.
TRUSTED = 0.95


class Classifier(NamedTuple):
    """The score is the logistic of ``bias`` plus the weights of all terms in a text, each counted once."""

    terms: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def _terms(texts: pa.Array, only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct word and word beginning; ``only`` names the sorted hashes that matter."""
    found = words(texts, ALPHANUMERIC)
    size, text = found.ends - found.starts, np.repeat(np.arange(len(texts)), np.diff(found.first))
    values, owners = [hashes(found)], [text]
    for length in BEGINNINGS:
        long = size >= length
        part = found._replace(starts=found.starts[long], ends=found.starts[long] + length)
        values.append(mixed(hashes(part) + np.uint64(length)))
        owners.append(text[long])
    value, owner = np.concatenate(values), np.concatenate(owners)
    if only is not None:
        maybe = np.zeros(1 << 20, bool)
        maybe[only >> np.uint64(44)] = True
        near = maybe[value >> np.uint64(44)]
        value, owner = value[near], owner[near]
        at = np.minimum(np.searchsorted(only, value), max(0, len(only) - 1))
        hit = only[at] == value if len(only) else np.zeros(0, bool)
        value, owner = value[hit], owner[hit]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], value[new]


def posterior(votes: np.ndarray, prior: float, rounds: int = 25) -> np.ndarray:
    """How likely each document (row) is toxic, given which voters (columns) spoke up.

    Expectation-maximisation over the voters' rates in both classes. Voters that
    agree more than the class explains share one voice: each counts by one over
    the sum of its correlations with those that spoke up too, chance left out.
    """
    votes = np.column_stack((votes, ~votes.any(axis=1))).astype(np.float32)  # the last voter: nobody spoke up
    likely = np.where(votes[:, -1] > 0, 0.05, 0.9)
    for _ in range(rounds):
        toxic, clean = likely.sum(), (1 - likely).sum()
        in_toxic, in_clean = (likely @ votes + 0.5) / (toxic + 1), ((1 - likely) @ votes + 0.5) / (clean + 1)
        rest = votes - np.outer(likely, in_toxic) - np.outer(1 - likely, in_clean)
        rest = (rest / (np.linalg.norm(rest, axis=0) + 1e-9)).astype(np.float32)
        alike = rest.T @ rest
        company = np.maximum(1, votes @ np.where(alike > 0.1, alike, 0))
        logit = np.log(prior / (1 - prior)) + (votes / company) @ np.log(in_toxic / in_clean)
        likely = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return likely


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 1e-5, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on likelihoods, by Newton steps."""
    x = np.column_stack((features, np.ones(len(features)))).astype(np.float32)
    cost = np.append(np.full(x.shape[1] - 1, penalty), 1e-9)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (guess - target) / len(x) + cost * weights
        curve = (x * (guess * (1 - guess) + 1e-6)[:, None].astype(np.float32)).T @ x / len(x)
        weights -= np.linalg.solve(curve + np.diag(cost), slope)
    return weights[:-1], float(weights[-1])


def learn(docs: DataFrame, labels: DataFrame, sample: int = 8_000, voters: int = 600) -> Classifier:
    """Fits the voters, their model and the classifier on at most ``sample`` labelled documents,
    near copies left out.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; null says
    nothing, of repeated ids the highest counts). The sample is the same in every
    run. Without both toxic and clean documents, every score is the toxic share.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # Of copies one is enough: many would make every word of theirs look like a sign.
    known = cut_lineage(one_of_each(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).select("text", F.col("toxic").cast("int").alias("toxic")))
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        share = min(max(toxic / total if total else 0.0, 1e-6), 1 - 1e-6)
        return Classifier(np.empty(0, np.uint64), np.empty(0), float(np.log(share / (1 - share))))
    prior = toxic / total

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=4 << 20):
            owner, term = _terms(batch["text"])
            label = batch["toxic"].to_numpy()[owner]
            terms, which = np.unique(term, return_inverse=True)
            yield pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "n": np.bincount(which), "toxic": np.bincount(which, label).astype(np.int64)})

    seen = known.mapInArrow(count, "term bigint, n bigint, toxic bigint").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where("n > 2")
    # The evidence that a term is commoner in toxic documents than chance among so many terms would make some.
    share = F.col("toxic") / F.col("n")
    evidence = F.col("n") * (share * F.log(share / prior) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - prior))).otherwise(0))
    signs = cut_lineage(seen.where(share >= max(TRUSTED, prior)).withColumn("evidence", evidence))
    least = float(np.log(max(1, signs.count()))) + 2
    terms = np.sort(np.array([row.term for row in signs.where(F.col("evidence") > least).orderBy(F.desc("evidence"), "term").limit(voters).collect()], np.int64).view(np.uint64))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            owner, term = _terms(batch["text"], terms)
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, np.searchsorted(terms, term).astype(np.int32))], ["votes"])

    rows = [row.votes for row in known.mapInArrow(vote, "votes array<int>").collect()]
    votes = np.zeros((len(rows), len(terms)), bool)
    for i, row in enumerate(rows):
        votes[i, row] = True
    weights, bias = fit_linear(votes, posterior(votes, prior))
    return Classifier(terms, weights, bias)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with ``toxic_score`` from 0 to 1 for the whole text; a null text scores as an empty one.

    An older column of this name is replaced.
    """
    docs = docs.drop("toxic_score")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, bias = classifier
        for batch in chunks(batches):
            owner, term = _terms(batch["text"], terms)
            found = weights[np.searchsorted(terms, term)] if len(term) else np.empty(0)
            logit = bias + np.bincount(owner, found, minlength=batch.num_rows)
            yield batch.append_column("toxic_score", pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30)))))

    return docs.mapInArrow(add, docs.select("*", F.lit(0.0).alias("toxic_score")).schema)
