"""The report on training runs: every section, its laws, and the warnings it gives."""

import logging

import numpy as np
import pytest

from marketlens.operators.ml import models as MD
from marketlens.plans import modeling
from marketlens.sources.sinks import current_table


def _listings(spark):
    """Made-up listings: the rating follows ``score``, ``late`` is often missing and ``fixed`` never varies."""
    rows = [(i, float(i % 40), float(i % 7) if i % 3 else None, 1.0, "ab"[i % 2], ["High", "Low", "Medium"][i % 40 // 14],
             1.0 + (i % 40) / 10, ["train", "train", "train", "valid", "test"][i * 7 // 40 % 5]) for i in range(400)]
    return spark.createDataFrame(rows, "_row_id bigint, score double, late double, fixed double, kind string, "
                                       "popularity_class string, rating double, split string")


@pytest.fixture(scope="module")
def reported(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(MD, "CLASSIFIERS", ["no_such_model", "forest_classifier"])
        patch.setattr(MD, "REGRESSORS", ["linear_regressor"])
        patch.setitem(MD.SPACES, "forest", {"numTrees": (3, 6, True), "maxDepth": (2, 5, True)})
        runs = [modeling.train_and_store(spark, modeling.Task(target, classification, _listings(spark),
                                                              ["score", "late", "fixed"], ["kind"]), trials=2)
                for target, classification in [("popularity_class", True), ("rating", False)]]
        rows = modeling.store_model_report(spark, runs).collect()
    return runs, {(r.task, r.section, r["item"], r.metric): r.value for r in rows}, rows


def test_report_is_stored_with_one_row_for_each_measure(spark, reported):
    _, values, rows = reported
    assert len(values) == len(rows)
    assert sorted(map(str, current_table(spark, "model_report").collect())) == sorted(map(str, rows))
    assert {r.section for r in rows if r.task == "popularity"} == {"comparison", "tuning", "quality", "importance", "leakage"}
    assert {r.section for r in rows if r.task == "rating"} == {"comparison", "tuning", "quality", "leakage"}


def test_comparison_and_trials_repeat_the_run(spark, reported):
    runs, values, _ = reported
    assert values["popularity", "comparison", "no_such_model", "weighted_f1"] is None
    assert values["popularity", "comparison", "no_such_model", "accuracy"] is None
    assert values["popularity", "comparison", "no_such_model", "chosen"] == 0
    assert values["popularity", "comparison", "forest_classifier", "chosen"] == 1
    assert values["rating", "comparison", "linear_regressor", "rmse"] < 0.1 < 0.9 < values["rating", "comparison", "linear_regressor", "r2"]
    failed = spark.read.parquet(f"{runs[0].bundle}/leaderboard").where("error is not null").collect()
    assert [row.model for row in failed] == ["no_such_model"]
    for trial, params, score, _ in runs[0].trials:
        assert values["popularity", "tuning", str(trial), "score"] == score
        assert {name: values["popularity", "tuning", str(trial), name] for name in params} == params
    for row in runs[0].report.collect():
        assert values["popularity", "quality", row.split, "accuracy"] == row.accuracy
        assert values["popularity", "quality", row.split, "weighted_f1"] == row.weighted_f1


def test_importances_are_shares_and_correlations_leave_out_missing_values(spark, reported):
    _, values, _ = reported
    shares = {key[2]: value for key, value in values.items() if key[1] == "importance"}
    assert set(shares) == {"score", "late", "fixed", "kind=a", "kind=b"}
    assert min(shares.values()) >= 0 and sum(shares.values()) == pytest.approx(1)
    train = _listings(spark).where("split = 'train'").toPandas()
    known = train[train["late"].notna()]
    for task, target in [("popularity", train["popularity_class"].map({"High": 0, "Low": 1, "Medium": 2})), ("rating", train["rating"])]:
        assert values[task, "leakage", "late", "target_corr"] == pytest.approx(np.corrcoef(known["late"], target[known.index])[0, 1])
        assert values[task, "leakage", "fixed", "target_corr"] is None
