"""Model input: feature roles, fill values, scaling, one-hot levels, label codes.

Every fit is an aggregate over training rows, so only the fitted numbers
(one per feature, and fewer than 100 levels per categorical feature) reach the
driver. The fitted steps become SQL expressions: the same text builds the
feature columns of a DataFrame and the SQLTransformer stage of a saved
PipelineModel, so a stored model scores raw processed rows with no refitting.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.stats import distinct_values

# Columns never used as features: identifiers, free text and lists.
NEVER_FEATURES = ["app_id", "name", "description", "reviews", "permissions", "last_updated"]

# Features left out per target because they give the target away.
POPULARITY_LEAKS = ["installs", "is_popular", "has_inapp"]
RATING_LEAKS = ["is_highly_rated"]

MAX_CATEGORICAL_LEVELS = 100
UNKNOWN = "Unknown"


def feature_roles(df: DataFrame, target: str, skip=("_row_id", "split")) -> DataFrame:
    """(column_name, role, distinct_count) for every column but the row id.

    Strings and booleans are categorical below 100 distinct values, else
    high-cardinality; the rest are numeric. One aggregate counts every
    candidate column's distinct values.
    """
    fields = [f for f in df.schema.fields if f.name not in skip]
    texty = [f for f in fields if isinstance(f.dataType, (T.StringType, T.BooleanType))
             and f.name not in NEVER_FEATURES and f.name != target]
    counts = df.agg(*[distinct_values(F.col(f.name), f.dataType).alias(f.name) for f in texty]).first().asDict() if texty else {}
    rows = []
    for f in fields:
        if f.name == target or f.name in NEVER_FEATURES:
            rows.append((f.name, "excluded", None))
        elif f.name in counts:
            n = int(counts[f.name])
            rows.append((f.name, "categorical" if n < MAX_CATEGORICAL_LEVELS else "high_cardinality", n))
        else:
            rows.append((f.name, "numeric", None))
    return df.sparkSession.createDataFrame(rows, "column_name string, role string, distinct_count bigint")


def role_lists(roles: DataFrame, exclude=()) -> tuple[list[str], list[str]]:
    """Numeric and categorical feature names, in table column order."""
    rows = roles.collect()
    numeric = [r.column_name for r in rows if r.role == "numeric" and r.column_name not in exclude]
    categorical = [r.column_name for r in rows if r.role == "categorical" and r.column_name not in exclude]
    return numeric, categorical


def _num(x) -> str:
    return "CAST(NULL AS DOUBLE)" if x is None else f"CAST({float(x)!r} AS DOUBLE)"


def _text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class FeatureSteps:
    """Fitted feature steps: fill values, scaling, levels and label codes."""

    target: str
    numeric: list[str]
    categorical: list[str]
    medians: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    levels: dict = field(default_factory=dict)
    labels: list | None = None

    def filled_number(self, c: str) -> str:
        return f"coalesce(CAST({_ident(c)} AS DOUBLE), {_num(self.medians.get(c))})"

    def filled_text(self, c: str) -> str:
        return f"coalesce(CAST({_ident(c)} AS STRING), {_text(UNKNOWN)})"

    def feature_sql(self) -> list[tuple[str, str]]:
        """(feature name, SQL expression) in vector order: scaled numbers, then indicators."""
        out = []
        for c in self.numeric:
            mean, std = self.means.get(c), self.stds.get(c)
            if mean is None or not std:
                out.append((c, "CAST(0.0 AS DOUBLE)"))
            else:
                out.append((c, f"({self.filled_number(c)} - {_num(mean)}) / {_num(std)}"))
        for c in self.categorical:
            for level in self.levels.get(c, []):
                out.append((f"{c}={level}",
                            f"CASE WHEN {self.filled_text(c)} = {_text(level)} THEN 1.0 ELSE 0.0 END"))
        return out

    def feature_names(self) -> list[str]:
        return [n for n, _ in self.feature_sql()]

    def label_sql(self) -> str:
        if self.labels is None:
            return f"CAST({_ident(self.target)} AS DOUBLE)"
        cases = " ".join(f"WHEN {_ident(self.target)} = {_text(lab)} THEN {float(i)!r}"
                         for i, lab in enumerate(self.labels))
        return f"CAST(CASE {cases} END AS DOUBLE)"

    def decode_sql(self, column: str = "prediction") -> str:
        cases = " ".join(f"WHEN {_ident(column)} = {float(i)!r} THEN {_text(lab)}"
                         for i, lab in enumerate(self.labels or []))
        return f"CASE {cases} END"

    def feature_columns(self) -> list[str]:
        return [f"_f{i}" for i in range(len(self.feature_sql()))]

    def transformer_statement(self, with_label: bool = True) -> str:
        parts = [f"{expr} AS _f{i}" for i, (_, expr) in enumerate(self.feature_sql())]
        if with_label:
            parts.append(f"{self.label_sql()} AS label")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def stages(self, with_label: bool = False) -> list:
        """MLlib stages turning processed rows into a ``features`` vector (and label)."""
        return [SQLTransformer(statement=self.transformer_statement(with_label)),
                VectorAssembler(inputCols=self.feature_columns(), outputCol="features")]

    def vectorize(self, df: DataFrame, with_label: bool = True) -> DataFrame:
        return PipelineModel(self.stages(with_label)).transform(df)

    def as_array(self, df: DataFrame) -> DataFrame:
        """Rows with ``features`` as array<double> and ``label``, by the same expressions."""
        feats = [F.expr(e) for _, e in self.feature_sql()]
        return df.select("*", F.array(*feats).alias("features"), F.expr(self.label_sql()).alias("label"))


def fit_feature_steps(train: DataFrame, target: str, numeric: list[str], categorical: list[str],
                      classification: bool = True) -> FeatureSteps:
    """Fit medians, scaling and levels on ``train`` (target already non-null).

    Medians are exact; means and population standard deviations are taken
    over the filled values; levels are the distinct filled values of each
    categorical feature (booleans as 'false' and 'true'), sorted by code point.
    """
    steps = FeatureSteps(target, list(numeric), list(categorical))
    if numeric:
        med = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in numeric]).first()
        steps.medians = {c: med[c] for c in numeric}
        filled = [F.expr(steps.filled_number(c)).alias(c) for c in numeric]
        base = train.select(*filled)
        moments = base.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(numeric)],
                           *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(numeric)]).first()
        steps.means = {c: moments[f"m_{i}"] for i, c in enumerate(numeric)}
        steps.stds = {c: moments[f"s_{i}"] for i, c in enumerate(numeric)}
    if categorical:
        pairs = train.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("c"), F.expr(steps.filled_text(c)).alias("v")) for c in categorical]))
            .alias("p")).select("p.*").distinct()
        levels: dict = {c: [] for c in categorical}
        for r in pairs.orderBy("c", "v").collect():
            levels[r.c].append(r.v)
        steps.levels = levels
    if classification:
        steps.labels = [r[0] for r in train.select(target).distinct().orderBy(target).collect()]
    return steps


def fill_table(steps: FeatureSteps, roles: dict) -> list[tuple]:
    """(column_name, role, fill_number, fill_text) rows of the fitted fill values."""
    rows = [(c, "numeric", steps.medians.get(c), None) for c in steps.numeric]
    rows += [(c, "categorical", None, UNKNOWN) for c in steps.categorical]
    order = {c: i for i, c in enumerate(roles)}
    return sorted(rows, key=lambda r: order.get(r[0], 0))
