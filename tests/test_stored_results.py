"""What jobs leave in storage: the current version of tables, summaries beside reviews, trained models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.ml import features as FT
from marketlens.operators.ml import models as MD
from marketlens.plans import modeling, reviews
from marketlens.session import table_dir
from marketlens.sources.sinks import current_table, store_parquet


def _latest(spark, name):
    """The newest version of a stored table that isn't published."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_dir(spark, name))
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    newest = max(found, key=lambda f: f.getModificationTime())
    return spark.read.parquet(newest.getPath().toString())


def _listings(spark, n=240):
    """Made-up listings with a split: the class follows the score, the rating the score and the kind."""
    rows = []
    for i in range(n):
        score, kind = float(i * 7 % 40), "xyz"[i % 3]
        rows.append((i, score, kind, "High" if score > 26 else "Medium" if score > 13 else "Low",
                     1 + score / 20 + "xyz".index(kind) / 2 + i % 5 / 50, ["train", "train", "valid", "test"][i // 3 % 4]))
    return spark.createDataFrame(rows, "_row_id bigint, score double, kind string, popularity_class string, rating double, split string")


def test_a_rerun_replaces_the_published_table(spark):
    for value in (1, 2):
        store_parquet(spark, spark.range(value), "published_rows", publish=True)
        assert current_table(spark, "published_rows").count() == value


def test_flat_reviews_leave_distribution_and_extremes(spark, small_dir):
    summary = reviews.flat_review_sentiment(spark, small_dir)
    kept = reviews.flat_review_scores(spark, small_dir).count()
    distribution = {row.label: row["count"] for row in _latest(spark, "sentiment_distribution").collect()}
    assert distribution.pop("all") == kept == sum(distribution.values())
    extremes = _latest(spark, "sentiment_extremes").collect()
    best = summary.orderBy(F.desc("avg_sentiment_score"), "app_name").first()
    assert [row.app_name for row in extremes if row.end == "top" and row.rank == 1] == [best.app_name]


def test_nested_reviews_leave_a_summary_by_app(spark, small_dir):
    scored = reviews.nested_review_sentiment(spark, small_dir)
    rollup = _latest(spark, "app_sentiment_rollup")
    assert rollup.agg(F.sum("review_count")).first()[0] == scored.count()


def test_least_squares_with_dependent_columns(spark):
    rows = _listings(spark)
    steps = FT.fit_feature_steps(rows, "rating", ["score"], ["kind"], classification=False)
    table = MD.fit_input(steps.vectorize(rows).select("_row_id", "features", "label"))
    got = MD.make_estimator("linear_regressor", 240).fit(table).transform(table).orderBy("_row_id").collect()
    x = np.array([[1.0, *row.features] for row in got])
    assert np.linalg.matrix_rank(x) < x.shape[1]
    y = np.array([row.label for row in got])
    exact = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.abs(exact - [row.prediction for row in got]).max() < 1e-6


@pytest.mark.parametrize("target", ["popularity_class", "rating"])
def test_training_tunes_stores_and_reloads(spark, monkeypatch, target):
    classification = target == "popularity_class"
    monkeypatch.setattr(MD, "CLASSIFIERS", ["logistic_classifier"])
    monkeypatch.setattr(MD, "REGRESSORS", ["linear_regressor"])
    result = modeling.train_and_store(
        spark, modeling.Task(target, classification, _listings(spark), ["score"], ["kind"]), trials=3)
    assert spark.read.parquet(f"{result.bundle}/trials").where("score is not null").count() == 3
    assert spark.read.parquet(f"{result.bundle}/leaderboard").where("is_best").count() == 1
    assert all((row.accuracy if classification else row.r2) > 0.8 for row in result.report.collect())
    other = FT.fit_feature_steps(_listings(spark).where("score > 20"), target, ["score"], ["kind"], classification)
    with pytest.raises(ValueError, match="differently"):
        modeling.check_reloaded(result.bundle, other, result.model, _listings(spark))


def test_failed_trials_leave_the_others_and_the_defaults(spark, monkeypatch):
    def scores(folds, name, classification, params=None):
        if params["maxDepth"] > limit:
            raise RuntimeError("made-up failure")
        return [(0, 0.5, 0.5)]

    monkeypatch.setattr(MD, "fold_scores", scores)
    limit = 10
    results = MD.random_search([], "forest", True, 12)
    assert {row[2] is None for row in results} == {True, False} and sum(row[3] for row in results) == 1
    limit = 0
    assert not any(row[3] for row in MD.random_search([], "forest", True, 4))
