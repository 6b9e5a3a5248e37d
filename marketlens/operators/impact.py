"""What a feature is worth: apps with it against apps without it in the same category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feature_impact(rows: DataFrame, features: list[str], outcomes: list[str]) -> DataFrame:
    """The mean difference in each outcome that goes with each feature, comparing within categories.

    ``rows`` has ``category``, the features as booleans and the outcomes as numbers.
    A category counts if at least two rows have the feature and two don't, and weighs
    by its rows. Rows where the feature or the outcome is null are left out. A pair
    that no category can tell apart has no rows and null estimates. ``low`` and
    ``high`` bound the effect with a certainty of 95 %.

    Rows are first added up by category and set of features, so the pairs of feature
    and outcome multiply these sums and not the rows.
    """
    moments = [F.struct(F.lit(o).alias("outcome"), F.count(o).alias("n"), F.sum(o).alias("x"), F.sum(F.col(o) * F.col(o)).alias("xx")) for o in outcomes]
    sums = rows.groupBy("category", *features).agg(F.array(*moments).alias("moments"))
    flags = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("held")) for f in features])
    long = sums.select("category", "moments", F.inline(flags)).select("category", "feature", "held", F.inline("moments")).where("held is not null")
    mean, n = F.try_divide(F.sum("x"), F.sum("n")), F.sum("n")
    groups = long.groupBy("category", "feature", "outcome", "held").agg(
        n.alias("n"), mean.alias("mean"), F.try_divide(F.greatest(F.sum("xx") - F.sum("x") * mean, F.lit(0.0)), (n - 1) * n).alias("variance"))

    def side(held: bool, column: str):
        return F.max(F.when(F.col("held") == held, F.col(column)))

    compared = groups.groupBy("category", "feature", "outcome").agg(
        side(True, "n").alias("with"), side(False, "n").alias("without"), (side(True, "mean") - side(False, "mean")).alias("difference"),
        (side(True, "variance") + side(False, "variance")).alias("variance")).where("`with` >= 2 and without >= 2")
    weight = F.col("with") + F.col("without")
    found = compared.groupBy("feature", "outcome").agg(
        F.sum("with").alias("rows_with"), F.sum("without").alias("rows_without"), (F.sum(weight * F.col("difference")) / F.sum(weight)).alias("effect"),
        (F.sqrt(F.sum(weight * weight * F.col("variance"))) / F.sum(weight)).alias("std_error"))
    pairs = rows.sparkSession.createDataFrame([(f, o) for f in features for o in outcomes], "feature string, outcome string")
    return pairs.join(found, ["feature", "outcome"], "left").select(
        "feature", "outcome", F.coalesce("rows_with", F.lit(0)).alias("rows_with"), F.coalesce("rows_without", F.lit(0)).alias("rows_without"), "effect", "std_error",
        (F.col("effect") - 1.96 * F.col("std_error")).alias("low"), (F.col("effect") + 1.96 * F.col("std_error")).alias("high"))
