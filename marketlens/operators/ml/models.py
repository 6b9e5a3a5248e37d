"""The baseline estimators, cross-validation, the leaderboard and the random search.

Cross-validation fits the feature steps once per fold and shares the
vectorized folds across every model and trial (persisted, so each fold is
built once); fits of different folds and trials run as concurrent Spark jobs.

Iterative MLlib fits run one Spark job per iteration (per tree level, per
boosting round, per optimizer step), so a fit's input is held in as many
partitions as its size calls for, ``ROWS_PER_FIT_PARTITION`` rows each, up to
the cluster's parallelism: a small training set is one task per pass and the
other cores run other folds and trials, while a large one still spreads over
the whole cluster. A fit that runs alone has no others to fill the cores, so its
input is dealt out more finely. Forests keep each row's node ids cached between levels, so
hundreds of deep trees do not re-route every row from the root at every level;
boosting grows one tree per round, where the cache costs more than it saves.
"""

from __future__ import annotations

import logging
import random
import statistics
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import (GBTClassifier, LogisticRegression, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.hashing import seeded_md5
from marketlens.operators.ml.features import FeatureSteps, fit_feature_steps
from marketlens.operators.ml.metrics import accuracy_and_f1, rmse_and_r2
from marketlens.operators.ordering import dense_ordinal, ordinal_within
from marketlens.sources.sinks import cut_lineage

logger = logging.getLogger(__name__)

CLASSIFIERS = ["logistic_classifier", "forest_classifier", "boosted_classifier"]
REGRESSORS = ["linear_regressor", "forest_regressor", "boosted_regressor"]

SEED = 42
ROWS_PER_FIT_PARTITION = 200_000
# A fit that runs alone gets smaller partitions, until there are this many.
ROWS_PER_LONE_PARTITION = 10_000
LONE_FIT_PARTITIONS = 12
# Per-task memory for tree split statistics; larger groups of nodes per pass mean fewer passes.
TREE_MEMORY_MB = 1024
FOREST_TREES = 100
FOREST_DEPTH = 12
LOGISTIC_C = 1.0

# Random-search ranges: (low, high, integer?).
FOREST_SPACE = {"numTrees": (50, 300, True), "maxDepth": (3, 20, True), "minInstancesPerNode": (1, 5, True)}
BOOSTING_SPACE = {"maxIter": (50, 300, True), "maxDepth": (3, 10, True), "stepSize": (0.01, 0.3, False),
                  "subsamplingRate": (0.6, 1.0, False)}
# The strength of the squared penalty of linear and logistic models, as a power of ten.
PENALTY_SPACE = {"penaltyExponent": (-6.0, 0.0, False)}
SPACES = {"forest": FOREST_SPACE, "boosting": BOOSTING_SPACE, "penalty": PENALTY_SPACE}
FAMILIES = {"forest": ("forest_classifier", "forest_regressor"),
            "boosting": ("boosted_classifier", "boosted_regressor"),
            "penalty": ("logistic_classifier", "linear_regressor")}


def make_estimator(name: str, n_train: int, params: dict | None = None):
    """An MLlib estimator for a model name, reading ``features`` and ``label``."""
    params = dict(params or {})
    penalty = 10.0 ** params["penaltyExponent"] if "penaltyExponent" in params else None
    if name == "logistic_classifier":
        # C x sum(log loss) + |w|^2 / 2 equals MLlib's mean loss + (1 / (C n)) |w|^2 / 2.
        return LogisticRegression(family="multinomial", regParam=penalty or 1.0 / (LOGISTIC_C * max(n_train, 1)),
                                  elasticNetParam=0.0, maxIter=1000, standardization=False, tol=1e-9)
    if name == "forest_classifier":
        p = {"numTrees": FOREST_TREES, "maxDepth": FOREST_DEPTH, **params}
        return RandomForestClassifier(featureSubsetStrategy="sqrt", seed=SEED, cacheNodeIds=True,
                                      maxMemoryInMB=TREE_MEMORY_MB, **_ints(p))
    if name == "boosted_classifier":
        return OneVsRest(classifier=GBTClassifier(seed=SEED, maxMemoryInMB=TREE_MEMORY_MB, **_ints(params)),
                         parallelism=3)
    if name == "linear_regressor":
        # Dependent columns (all levels of a category) send the fit to an iterative solver over the
        # small covariance matrix, which needs a tight tolerance to reach the least squares.
        return LinearRegression(regParam=penalty or 0.0, solver="auto", maxIter=20_000, tol=1e-14)
    if name == "forest_regressor":
        p = {"numTrees": FOREST_TREES, "maxDepth": FOREST_DEPTH, **params}
        return RandomForestRegressor(featureSubsetStrategy="all", seed=SEED, cacheNodeIds=True,
                                     maxMemoryInMB=TREE_MEMORY_MB, **_ints(p))
    if name == "boosted_regressor":
        return GBTRegressor(seed=SEED, maxMemoryInMB=TREE_MEMORY_MB, **_ints(params))
    raise ValueError(f"unknown model: {name!r}")


def fit_partitions(rows: int, alone: bool = False) -> int:
    """Partitions for a fit input of ``rows`` rows: one per ROWS_PER_FIT_PARTITION, whatever the cluster.

    With ``alone``, one per ROWS_PER_LONE_PARTITION while that gives at most LONE_FIT_PARTITIONS.
    """
    lone = min(LONE_FIT_PARTITIONS, -(-rows // ROWS_PER_LONE_PARTITION)) if alone else 1
    return max(1, lone, -(-rows // ROWS_PER_FIT_PARTITION))


def fit_input(df: DataFrame, rows: int | None = None, alone: bool = False) -> DataFrame:
    """``df`` dealt out by ``_row_id`` to the partitions its size calls for, sorted, and persisted.

    Tree models draw their samples by partition, so the same rows have to lie in
    the same places on every cluster to give the same model. The rows come from a
    checkpoint: Spark sends the plan behind a fit's input with every one of its
    many small jobs, and the plan of the feature steps is long. ``alone`` is for a
    fit that doesn't share the cluster with other folds or trials.
    """
    rows = df.count() if rows is None else rows
    return cut_lineage(df.repartition(fit_partitions(rows, alone), "_row_id").sortWithinPartitions("_row_id")).persist()


def _ints(p: dict) -> dict:
    whole = {"numTrees", "maxDepth", "minInstancesPerNode", "maxIter"}
    return {k: (int(v) if k in whole else float(v)) for k, v in p.items()}


def assign_folds(rows: DataFrame, k: int = 5, seed: int = SEED, stratify: str | None = None,
                 key: str = "_row_id") -> DataFrame:
    """fold = position mod k in seeded-MD5 order of the key (within each class if stratified)."""
    keyed = rows.withColumn("_fold_key", seeded_md5(key, seed))
    if stratify:
        placed = ordinal_within(keyed, stratify, "_fold_key", "_fold_pos")
    else:
        placed = dense_ordinal(keyed, "_fold_key", "_fold_pos")
    return placed.withColumn("fold", (F.col("_fold_pos") % k).cast("int")).drop("_fold_key", "_fold_pos")


@dataclass
class Fold:
    fold: int
    steps: FeatureSteps
    train: DataFrame
    valid: DataFrame


def prepare_folds(rows: DataFrame, target: str, numeric, categorical, classification: bool,
                  k: int = 5) -> list[Fold]:
    """Per fold: fit the feature steps on the other folds and vectorize both sides (persisted).

    The folded rows are checkpointed first, since every fold reads them for
    each fitted step and both vectorized sides; the folds are prepared as
    concurrent Spark jobs.
    """
    rows = cut_lineage(rows)
    total = rows.count()

    def prepare(f: int) -> Fold:
        fit_rows = rows.where(F.col("fold") != f)
        steps = fit_feature_steps(fit_rows, target, numeric, categorical, classification)
        train = fit_input(steps.vectorize(fit_rows).select("_row_id", "features", "label"), total)
        valid = fit_input(steps.vectorize(rows.where(F.col("fold") == f)).select("_row_id", "features", "label"),
                          total // k + 1)
        return Fold(f, steps, train, valid)

    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(prepare, range(k)))


def release(folds: list[Fold]) -> None:
    for f in folds:
        f.train.unpersist()
        f.valid.unpersist()


def fold_scores(folds: list[Fold], name: str, classification: bool, params: dict | None = None,
                parallel: int = 5) -> list[tuple]:
    """(fold, metric1, metric2) per fold: (accuracy, weighted F1) or (RMSE, R-squared)."""
    def run(f: Fold):
        model = make_estimator(name, f.train.count(), params).fit(f.train)
        pred = model.transform(f.valid)
        return (f.fold, *(accuracy_and_f1(pred) if classification else rmse_and_r2(pred)))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return sorted(pool.map(run, folds))


def mean_and_pop_std(values: list[float]) -> tuple[float, float]:
    return statistics.fmean(values), statistics.pstdev(values)


def leaderboard(folds: list[Fold], task: str, models: list[str]) -> list[tuple]:
    """(task, model, score_mean, score_std, error, is_best, other_mean); the first of equal bests wins.

    Models compete by weighted F1 or R-squared; ``other_mean`` is their mean accuracy or RMSE.
    """
    classification = task == "classification"
    rows = []
    for name in models:
        try:
            _, others, scores = zip(*fold_scores(folds, name, classification))
            if any(s is None for s in scores):
                raise ValueError("score undefined on a fold")
            mean, std = mean_and_pop_std(scores)
            rows.append([task, name, mean, std, None, False, statistics.fmean(others)])
        except Exception as exc:
            rows.append([task, name, None, None, f"{type(exc).__name__}: {exc}", False, None])
    scored = [r for r in rows if r[4] is None]
    if scored:
        best = max(scored, key=lambda r: r[2])
        best[5] = True
    return [tuple(r) for r in rows]


def sample_params(family: str, trials: int, seed: int = SEED) -> list[dict]:
    """Seeded random draws from the family's search space, every value within its range."""
    space = SPACES[family]
    rng = random.Random(seed)
    draws = []
    for _ in range(trials):
        p = {}
        for name, (lo, hi, whole) in space.items():
            p[name] = float(rng.randint(lo, hi)) if whole else rng.uniform(lo, hi)
        draws.append(p)
    return draws


def family_model(family: str, classification: bool) -> str:
    return FAMILIES[family][0 if classification else 1]


def model_family(name: str) -> str:
    return next(family for family, names in FAMILIES.items() if name in names)


def random_search(folds: list[Fold], family: str, classification: bool, trials: int = 30,
                  seed: int = SEED, parallel: int = 4) -> list[tuple]:
    """(trial, params, score, is_best): mean 5-fold weighted F1 or R-squared per trial.

    A trial whose fit fails has no score; the others go on.
    """
    name = family_model(family, classification)
    draws = sample_params(family, trials, seed)

    def run(i):
        try:
            scores = [s[2] for s in fold_scores(folds, name, classification, draws[i])]
        except Exception:
            logger.exception("trial %d of %s failed: %s", i + 1, name, draws[i])
            scores = [None]
        return (i + 1, draws[i], statistics.fmean(scores) if None not in scores else None)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(run, range(trials)))
    valid = [r for r in results if r[2] is not None]
    best = max(valid, key=lambda r: (r[2], -r[0]))[0] if valid else None
    return [(t, p, s, t == best) for t, p, s in results]
