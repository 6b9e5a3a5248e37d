"""Modeling jobs: feature preparation, baseline models, validation, tuning and stored bundles.

Popularity (``popularity_class``) is a three-class problem over all processed
listings; rating is a regression over listings with 0 < rating <= 5. Every
fitted step uses training rows only. Inputs are stored once per job and read
back, so the many fits of cross-validation and tuning start from files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import stats as ST
from marketlens.operators.ml import category_models as CM
from marketlens.operators.ml import features as FT
from marketlens.operators.ml import models as MD
from marketlens.operators.ml import report as RP
from marketlens.operators.ml.bundle import load_bundle, save_bundle, scoring_pipeline
from marketlens.operators.ml.metrics import classification_report, regression_report
from marketlens.operators.split import assign_split
from marketlens.plans.catalog import processed_catalog
from marketlens.plans.reviews import app_review_features
from marketlens.session import new_output_dir
from marketlens.sources.sinks import cut_lineage, store_parquet

POPULARITY = "popularity_class"
RATING = "rating"
# Fixed codes of the popularity classes (sorted by code point).
POPULARITY_CODES = {"High": 0, "Low": 1, "Medium": 2}


@dataclass
class Task:
    target: str
    classification: bool
    rows: DataFrame
    numeric: list
    categorical: list

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")


def split_rows(spark: SparkSession, data_dir: str, store: bool = False) -> DataFrame:
    rows = assign_split(processed_catalog(spark, data_dir))
    return store_parquet(spark, rows, "model_input") if store else rows


def popularity_task_on(split: DataFrame) -> Task:
    """The popularity classification task over processed listings that carry a split column."""
    rows = split.where(F.col(POPULARITY).isNotNull())
    numeric, categorical = FT.role_lists(FT.feature_roles(rows, POPULARITY), FT.POPULARITY_LEAKS)
    return Task(POPULARITY, True, rows, numeric, categorical)


def rating_task_on(split: DataFrame) -> Task:
    """The rating regression task over validly rated listings that carry a split column."""
    rows = split.where((F.col(RATING) > 0) & (F.col(RATING) <= 5))
    numeric, categorical = FT.role_lists(FT.feature_roles(rows, RATING), FT.RATING_LEAKS)
    return Task(RATING, False, rows, numeric, categorical)


def popularity_task(spark: SparkSession, data_dir: str, store: bool = False) -> Task:
    return popularity_task_on(split_rows(spark, data_dir, store))


def rating_task(spark: SparkSession, data_dir: str, store: bool = False) -> Task:
    return rating_task_on(split_rows(spark, data_dir, store))


def fitted_steps(task: Task) -> FT.FeatureSteps:
    return FT.fit_feature_steps(task.train, task.target, task.numeric, task.categorical, task.classification)


def _all_feature_steps(spark, data_dir) -> FT.FeatureSteps:
    """Steps fitted on every numeric and categorical role (no leak exclusion)."""
    rows = split_rows(spark, data_dir).where(F.col(POPULARITY).isNotNull())
    numeric, categorical = FT.role_lists(FT.feature_roles(rows, POPULARITY))
    return FT.fit_feature_steps(rows.where(F.col("split") == "train"), POPULARITY, numeric, categorical)


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.feature_roles(processed_catalog(spark, data_dir), POPULARITY)


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = _all_feature_steps(spark, data_dir)
    order = [f.name for f in processed_catalog(spark, data_dir).schema.fields]
    return spark.createDataFrame(FT.fill_table(steps, order),
                                 "column_name string, role string, fill_number double, fill_text string")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = _all_feature_steps(spark, data_dir)
    rows = [(c, steps.means.get(c), steps.stds.get(c)) for c in steps.numeric]
    return spark.createDataFrame(rows, "column_name string, mean double, std double")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = _all_feature_steps(spark, data_dir)
    rows = [(c, lvl, i) for c in steps.categorical for i, lvl in enumerate(steps.levels.get(c, []))]
    return spark.createDataFrame(rows, "column_name string, level string, position int")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    labels = train.where(F.col(POPULARITY).isNotNull()).select(F.col(POPULARITY).alias("label")).distinct()
    return labels.select("label", (F.dense_rank().over(_label_order()) - 1).cast("int").alias("index"))


def _label_order():
    from pyspark.sql import Window
    return Window.orderBy("label")


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    task = popularity_task(spark, data_dir)
    steps = fitted_steps(task)
    return steps.as_array(task.rows).select("_row_id", "split", "features", "label")


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_rows(spark, data_dir).where(F.col("split") == "train").select("_row_id", POPULARITY)
    return MD.assign_folds(train, 5, 42, stratify=POPULARITY).select("_row_id", POPULARITY, "fold")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of a fixed rule (rating_count thresholds) against the test split's classes."""
    test = split_rows(spark, data_dir).where(F.col("split") == "test")
    rule = (F.when(F.col("rating_count") > 100_000, "High")
            .when(F.col("rating_count") > 10_000, "Medium").otherwise("Low"))
    return classification_report(test.select(F.col(POPULARITY).alias("label"), rule.alias("prediction")))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of per-category training means as rating predictions on the test split."""
    rows = split_rows(spark, data_dir).where((F.col(RATING) > 0) & (F.col(RATING) <= 5))
    train = rows.where(F.col("split") == "train")
    overall = train.select(F.avg(RATING)).scalar()
    per_cat = train.groupBy("category").agg(F.avg(RATING).alias("_cat_mean"))
    test = rows.where(F.col("split") == "test").join(per_cat, "category", "left")
    pred = test.select(F.col(RATING).alias("label"), F.coalesce("_cat_mean", overall).alias("prediction"))
    return regression_report(pred)


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread, range and target correlation of every numeric feature; box statistics stored beside."""
    p = processed_catalog(spark, data_dir)
    numeric, _ = FT.role_lists(FT.feature_roles(p, POPULARITY))
    code = F.create_map(*[x for k, v in POPULARITY_CODES.items() for x in (F.lit(k), F.lit(float(v)))])
    y = code[F.col(POPULARITY)]
    long = cut_lineage(p.select(POPULARITY, y.alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in numeric]))
        .alias("_e")).select(POPULARITY, "_y", "_e.*"))
    x = F.col("value")
    out = long.groupBy("column_name").agg(
        F.count_distinct(x).alias("distinct_count"), F.min(x).alias("min"), F.max(x).alias("max"),
        F.avg(x).alias("mean"), F.stddev_pop(x).alias("std"), ST.pearson(x, F.col("_y")).alias("target_corr"))
    out = out.withColumn("flagged", F.coalesce(F.abs("target_corr") > 0.9, F.lit(False)))
    classes = p.groupBy(POPULARITY).count().orderBy(F.desc("count"), POPULARITY).limit(10).select(POPULARITY)
    per_class = long.join(F.broadcast(classes), POPULARITY, "left_semi")
    store_parquet(spark, ST.box_stats(per_class, ["column_name", POPULARITY], "value"), "leakage_box_stats")
    return out


def _predictions(task: Task, name: str, steps=None, params=None):
    steps = steps or fitted_steps(task)
    train = MD.fit_input(steps.vectorize(task.train).select("_row_id", "features", "label"), alone=True)
    model = MD.make_estimator(name, train.count(), params).fit(train)
    train.unpersist()
    test = steps.vectorize(task.rows.where(F.col("split") == "test"))
    return model, steps, model.transform(test)


def _class_output(pred: DataFrame, with_probabilities: bool = True) -> DataFrame:
    cols = ["_row_id", "label", "prediction"]
    if with_probabilities:
        return pred.select(*cols, vector_to_array("probability").alias("probabilities"))
    return pred.select(*cols)


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, pred = _predictions(popularity_task(spark, data_dir, store=True), "logistic_classifier")
    return _class_output(pred)


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, pred = _predictions(popularity_task(spark, data_dir, store=True), "forest_classifier")
    return _class_output(pred)


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, pred = _predictions(popularity_task(spark, data_dir, store=True), "boosted_classifier")
    return _class_output(pred, with_probabilities=False)


def linear_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, pred = _predictions(rating_task(spark, data_dir, store=True), "linear_regressor")
    return pred.select("_row_id", "label", "prediction")


def forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, pred = _predictions(rating_task(spark, data_dir, store=True), "forest_regressor")
    return pred.select("_row_id", "label", "prediction")


def boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, pred = _predictions(rating_task(spark, data_dir, store=True), "boosted_regressor")
    return pred.select("_row_id", "label", "prediction")


def _task_folds(task: Task) -> list:
    train = task.train
    folded = MD.assign_folds(train, 5, 42, stratify=task.target if task.classification else None)
    return MD.prepare_folds(folded, task.target, task.numeric, task.categorical, task.classification)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold RMSE and R-squared of least squares on ratings; fold mean and population spread."""
    folds = _task_folds(rating_task(spark, data_dir, store=True))
    try:
        scores = MD.fold_scores(folds, "linear_regressor", classification=False)
    finally:
        MD.release(folds)
    rows = []
    for i, metric in [(1, "rmse"), (2, "r2")]:
        mean, std = MD.mean_and_pop_std([s[i] for s in scores])
        rows.append((metric, mean, std))
    return spark.createDataFrame(rows, "metric string, mean double, std double")


LEADERBOARD_SCHEMA = ("task string, model string, score_mean double, score_std double, error string, "
                      "is_best boolean, other_mean double")


def task_leaderboard(task: Task, folds=None) -> list[tuple]:
    own = folds is None
    folds = folds or _task_folds(task)
    try:
        kind = "classification" if task.classification else "regression"
        return MD.leaderboard(folds, kind, MD.CLASSIFIERS if task.classification else MD.REGRESSORS)
    finally:
        if own:
            MD.release(folds)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = task_leaderboard(popularity_task(spark, data_dir, store=True))
    rows += task_leaderboard(rating_task(spark, data_dir, store=True))
    return spark.createDataFrame(rows, LEADERBOARD_SCHEMA).drop("other_mean")


TRIALS_SCHEMA = "trial int, params map<string,double>, score double, is_best boolean"


def tune_hyperparameters(spark: SparkSession, data_dir: str, family: str = "forest",
                         trials: int = 30) -> DataFrame:
    """Random search over forest settings for popularity, then a refit of the best on all train rows."""
    task = popularity_task(spark, data_dir, store=True)
    folds = _task_folds(task)
    try:
        results = MD.random_search(folds, family, True, trials)
    finally:
        MD.release(folds)
    # Without any scored trial the model keeps its default settings.
    best = next((r[1] for r in results if r[3]), None)
    _predictions(task, MD.family_model(family, True), params=best)
    return spark.createDataFrame(results, TRIALS_SCHEMA)


@dataclass
class TrainingResult:
    task: Task
    model_name: str
    params: dict
    bundle: str
    report: DataFrame
    leaderboard: list
    trials: list
    steps: FT.FeatureSteps
    model: object


def train_and_store(spark: SparkSession, task: Task, trials: int = 30) -> TrainingResult:
    """Compare baselines by 5-fold cross-validation, tune the best, refit, store, reload, evaluate.

    Forests and boosted trees are tuned over their sizes, linear and logistic
    models over their penalty. The default settings stay if no trial beats them.
    The leaderboard and the trials are stored beside the model, and the stored
    model has to predict what the fitted one does.
    """
    folds = _task_folds(task)
    try:
        board = task_leaderboard(task, folds)
        best, baseline = next((r[1], r[2]) for r in board if r[5])
        results = MD.random_search(folds, MD.model_family(best), task.classification, trials)
        params = next((dict(r[1]) for r in results if r[3] and r[2] > baseline), {})
    finally:
        MD.release(folds)
    steps = fitted_steps(task)
    train = MD.fit_input(steps.vectorize(task.train).select("_row_id", "features", "label"), alone=True)
    model = MD.make_estimator(best, train.count(), params).fit(train)
    train.unpersist()
    report_rows = []
    for split in ["valid", "test"]:
        pred = model.transform(steps.vectorize(task.rows.where(F.col("split") == split)))
        if task.classification:
            r = classification_report(pred).where(F.col("class") == "all").first()
            report_rows.append((split, best, float(r.accuracy), float(r.f1), r.grade))
        else:
            r = regression_report(pred).first()
            report_rows.append((split, best, float(r.rmse), None if r.r2 is None else float(r.r2), r.grade))
    schema = ("split string, model string, accuracy double, weighted_f1 double, grade string"
              if task.classification else "split string, model string, rmse double, r2 double, grade string")
    report = spark.createDataFrame(report_rows, schema)
    folder = new_output_dir(spark, f"model_{task.target}")
    save_bundle(spark, folder, steps, model, {"model": best, **params}, report,
                leaderboard=spark.createDataFrame(board, LEADERBOARD_SCHEMA),
                trials=spark.createDataFrame(results, TRIALS_SCHEMA))
    check_reloaded(folder, steps, model, task.rows.where(F.col("split") == "test"))
    return TrainingResult(task, best, params, folder, report, board, results, steps, model)


def check_reloaded(folder: str, steps: FT.FeatureSteps, model, rows: DataFrame) -> None:
    """Raise if the model stored in ``folder`` predicts anything else for ``rows`` than ``model``."""
    fitted = scoring_pipeline(steps, model).transform(rows).select("_row_id", "prediction")
    reloaded = load_bundle(folder).transform(rows).select("_row_id", F.col("prediction").alias("reloaded"))
    differing = fitted.join(reloaded, "_row_id").where(~F.col("prediction").eqNullSafe(F.col("reloaded"))).count()
    if differing:
        raise ValueError(f"the model stored in {folder} predicts {differing} rows differently")


def popularity_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_store(spark, popularity_task(spark, data_dir, store=True)).report


def rating_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_store(spark, rating_task(spark, data_dir, store=True)).report


def store_model_report(spark: SparkSession, runs: list[TrainingResult]) -> DataFrame:
    """One table of what the training runs found, stored beside their models.

    For each run: how the models compared, every trial of the search, quality on
    held-out rows, the features the stored model relies on, and each numeric
    feature's correlation with the target. Error messages of failed models are in
    the ``leaderboard`` table of the run's model folder.
    """
    rows = []
    for run in runs:
        task = run.task
        name, metrics = ("popularity", ("accuracy", "weighted_f1")) if task.classification else ("rating", ("rmse", "r2"))
        sections = {
            "comparison": RP.comparison_rows(run.leaderboard, metrics),
            "tuning": RP.tuning_rows(run.trials),
            "quality": [(row.split, metric, row[metric]) for row in run.report.collect() for metric in metrics],
            "importance": RP.importance_rows(run.steps, run.model),
            "leakage": RP.leakage_rows(run.steps, task.train)}
        rows += [(name, section, *entry) for section, entries in sections.items() for entry in entries]
    return store_parquet(spark, spark.createDataFrame(rows, RP.REPORT_SCHEMA).coalesce(1), "model_report", publish=True)


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the popularity and the rating model and report on both in one table."""
    split = split_rows(spark, data_dir, store=True)
    return store_model_report(spark, [train_and_store(spark, task)
                                      for task in (popularity_task_on(split), rating_task_on(split))])


def model_save_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the popularity bundle, reload it, and score the test split both ways."""
    task = popularity_task(spark, data_dir, store=True)
    result = train_and_store(spark, task)
    test = task.rows.where(F.col("split") == "test")
    stored = load_bundle(result.bundle)
    direct = scoring_pipeline(result.steps, result.model).transform(test).select("_row_id", F.col("predicted_label").alias("prediction"))
    reloaded = stored.transform(test).select("_row_id", F.col("predicted_label").alias("reloaded_prediction"))
    return direct.join(reloaded, "_row_id")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked forest importances by feature name; the leakage summary is stored beside."""
    model, steps, _ = _predictions(popularity_task(spark, data_dir, store=True), "forest_classifier")
    names = steps.feature_names()
    values = model.featureImportances.toArray().tolist()
    rows = sorted(zip(names, values), key=lambda r: (-r[1], r[0]))
    out = spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(rows)],
                                "feature string, importance double, rank int")
    top = rows[0][1] if rows else 0.0
    summary = spark.createDataFrame(
        [(sum(v > 0 for _, v in rows), sum(v > 0.01 for _, v in rows), rows[0][0] if rows else None, top,
          top > 0.9)],
        "above_zero int, above_001 int, top_feature string, top_share double, leakage_warning boolean")
    store_parquet(spark, summary, "feature_importance_summary")
    return out


LOGGED_FEATURES = ["rating_count", "installs", "price", "size_mb", "description_length", "review_count"]
CATEGORY_MODEL_FEATURES = [*LOGGED_FEATURES, "permission_count", "mean_compound", "days_since_update"]


def category_rating_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rating model for each category, stored, with its error beside that of the category's mean rating."""
    reviewed = app_review_features(spark, data_dir).select("_row_id", "review_count", "mean_compound", "days_since_update")
    rated = split_rows(spark, data_dir).where((F.col(RATING) > 0) & (F.col(RATING) <= 5)).join(reviewed, "_row_id")
    logged = {c: F.log1p(F.greatest(F.col(c), F.lit(0))) for c in LOGGED_FEATURES}
    rows = cut_lineage(rated.select("category", "split", RATING, *[
        logged.get(c, F.col(c)).cast("double").alias(c) for c in CATEGORY_MODEL_FEATURES]))
    models = CM.fit_category_models(rows.where("split = 'train'"), CATEGORY_MODEL_FEATURES, RATING)
    stored = store_parquet(spark, models, "category_rating_models", publish=True)
    return CM.category_model_report(rows.where("split = 'test'"), stored, CATEGORY_MODEL_FEATURES, RATING, 1.0, 5.0)
