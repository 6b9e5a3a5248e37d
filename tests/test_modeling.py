"""Model metrics, folds, parameter draws and bundles against brute-force Python versions."""

import hashlib
import math
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators.ml import features as FT
from marketlens.operators.ml import models as MD


def _weighted_f1(pairs):
    classes = sorted({str(t) for t, _ in pairs} | {str(p) for _, p in pairs})
    total, f1_sum = len(pairs), 0.0
    for c in classes:
        tp = sum(1 for t, p in pairs if str(t) == c and str(p) == c)
        support = sum(1 for t, _ in pairs if str(t) == c)
        predicted = sum(1 for _, p in pairs if str(p) == c)
        prec = tp / predicted if predicted else 0.0
        rec = tp / support if support else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        f1_sum += f1 * support
    return sum(1 for t, p in pairs if t == p) / total, f1_sum / total


def test_folds_follow_seeded_md5_order(spark):
    ids = list(range(1, 38)) + [1000, 10**12]
    df = spark.createDataFrame([(i,) for i in ids], "_row_id bigint").repartition(4)
    got = dict(MD.assign_folds(df, 5, 42).select("_row_id", "fold").collect())
    order = sorted(ids, key=lambda i: hashlib.md5(f"{i}_42".encode()).hexdigest())
    assert got == {i: pos % 5 for pos, i in enumerate(order)}


def test_stratified_folds_count_within_each_class(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(60)]
    df = spark.createDataFrame(rows, "_row_id bigint, cls string")
    got = dict(MD.assign_folds(df, 5, 42, stratify="cls").select("_row_id", "fold").collect())
    for cls in ["a", "b"]:
        members = sorted((i for i, c in rows if c == cls),
                         key=lambda i: hashlib.md5(f"{i}_42".encode()).hexdigest())
        assert [got[i] for i in members] == [pos % 5 for pos in range(len(members))]


@pytest.mark.parametrize("family", ["forest", "boosting"])
def test_parameter_draws_stay_in_range_and_repeat(family):
    space = MD.FOREST_SPACE if family == "forest" else MD.BOOSTING_SPACE
    draws = MD.sample_params(family, 30, 42)
    assert draws == MD.sample_params(family, 30, 42)
    assert len(draws) == 30
    for d in draws:
        for name, (lo, hi, whole) in space.items():
            assert lo <= d[name] <= hi
            if whole:
                assert d[name] == int(d[name])


def test_fit_partitions_follow_size():
    assert MD.fit_partitions(10) == 1
    assert MD.fit_partitions(MD.ROWS_PER_FIT_PARTITION + 1) == 2


def test_a_lone_fit_spreads_over_the_cluster(spark):
    assert [MD.fit_partitions(rows, alone=True) for rows in (0, 10_000, 10_001, 10**6, 10**7)] == [1, 1, 2, 12, 50]
    rows = spark.range(25_000).withColumnRenamed("id", "_row_id")
    spread = MD.fit_input(rows, alone=True)
    assert spread.rdd.getNumPartitions() == 3 and spread.count() == 25_000
    assert MD.fit_input(rows).rdd.getNumPartitions() == 1


def _toy_rows(spark):
    # Made-up listings: the class follows the score, the kind adds a level with a null.
    rows = []
    for i in range(120):
        score = float(i % 40)
        kind = None if i % 17 == 0 else ("x" if i % 2 else "y")
        label = "High" if score > 26 else "Medium" if score > 13 else "Low"
        rows.append((i, score if i % 11 else None, kind, label))
    return spark.createDataFrame(rows, "_row_id bigint, score double, kind string, popularity_class string")


def test_feature_steps_fill_scale_and_encode(spark):
    rows = _toy_rows(spark)
    steps = FT.fit_feature_steps(rows, "popularity_class", ["score"], ["kind"], True)
    pdf = rows.toPandas()
    assert steps.medians["score"] == pytest.approx(pdf["score"].median())
    filled = pdf["score"].fillna(pdf["score"].median())
    assert steps.means["score"] == pytest.approx(filled.mean())
    assert steps.stds["score"] == pytest.approx(filled.std(ddof=0))
    assert steps.levels["kind"] == sorted(set(pdf["kind"].fillna(FT.UNKNOWN)))
    assert steps.labels == ["High", "Low", "Medium"]
    vec = steps.vectorize(rows).select("features", "label").collect()
    assert all(len(r.features) == 1 + len(steps.levels["kind"]) for r in vec)
    assert {r.label for r in vec} == {0.0, 1.0, 2.0}


def test_leaderboard_names_one_best_and_records_failures(spark):
    rows = _toy_rows(spark).withColumn("target", F.col("score") * 0.1)
    folded = MD.assign_folds(rows.where(F.col("score").isNotNull()), 3, 42)
    folds = MD.prepare_folds(folded, "target", ["score"], ["kind"], False, k=3)
    try:
        board = MD.leaderboard(folds, "regression", ["linear_regressor", "no_such_model", "linear_regressor"])
    finally:
        MD.release(folds)
    assert [r[5] for r in board] == [True, False, False]
    assert board[1][4] is not None and board[1][2] is None
    assert board[0][2] == pytest.approx(1.0)
