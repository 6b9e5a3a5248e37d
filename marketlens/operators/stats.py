"""Summary statistics and the tables behind the exploration charts.

Every statistic is an aggregate with map-side partial aggregation; several
statistics over one table are fused into one ``agg`` so the table is scanned
once. Quantiles use Spark's exact ``percentile``, which keeps one counter per
distinct value: right for ratings, install tiers and prices. Group-level
results are small and are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import round_half_up
from marketlens.functions.predicates import FILTER_NAMES, row_filter
from marketlens.operators.ordering import top_k

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType)


def is_numeric(dtype) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def profiled_fields(df: DataFrame, skip=("_row_id",)):
    return [f for f in df.schema.fields if f.name not in skip]


def valid_rated(df: DataFrame) -> DataFrame:
    return df.where(row_filter("valid_rating"))


def category_ranking(df: DataFrame, n: int, category: str = "category") -> DataFrame:
    """The n categories with most rows, ties by name; a distributed top-k over group counts."""
    counts = df.groupBy(category).agg(F.count(F.lit(1)).alias("_rows"))
    return top_k(counts, n, [F.desc("_rows"), F.asc(category)], "_category_rank")


def top_category_rows(df: DataFrame, n: int = 15, category: str = "category") -> DataFrame:
    """Valid-rated rows of the n largest categories among valid-rated rows (semi-join)."""
    rated = valid_rated(df)
    top = category_ranking(rated, n, category).select(category)
    return rated.join(F.broadcast(top), category, "left_semi")


def category_rating_stats(df: DataFrame, n: int = 10, category: str = "category",
                          rating: str = "rating") -> DataFrame:
    """Mean, sample spread and size of valid ratings for the n largest categories.

    One aggregation by category gives both the ranking counts and the
    statistics, so the table is scanned and shuffled once (partial aggregates
    only); the top-n and the final ranking work on one row per category.
    """
    per_cat = (valid_rated(df).groupBy(category)
               .agg(F.count(F.lit(1)).alias("rating_count"),
                    F.avg(rating).alias("_mean"), F.stddev_samp(rating).alias("_std")))
    top = per_cat.orderBy(F.desc("rating_count"), F.asc(category)).limit(n)
    stats = top.select(category,
                       round_half_up("_mean", 2).alias("mean_rating"),
                       round_half_up("_std", 2).alias("std_rating"),
                       F.col("rating_count").cast("bigint").alias("rating_count"))
    ranked = stats.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("mean_rating"), F.asc(category))).cast("int"))
    return ranked.select(category, "mean_rating", "std_rating", "rating_count", "rank")


def summary_statistics(df: DataFrame) -> DataFrame:
    """One-row overview; every statistic in one aggregate plus the top category."""
    rated = F.col("rating") > 0
    main = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_apps"),
        F.count_distinct("category").cast("bigint").alias("unique_categories"),
        (100.0 * F.avg((F.col("price") == 0).cast("double"))).alias("free_apps_pct"),
        F.avg(F.when(rated, F.col("rating"))).alias("avg_rating"),
        F.stddev_samp(F.when(rated, F.col("rating"))).alias("rating_std"),
        (100.0 * F.avg(F.when(rated, (F.col("rating") >= 4).cast("double")))).alias("highly_rated_pct"),
        F.median(F.when(F.col("installs") > 0, F.col("installs"))).cast("double").alias("median_installs"),
        F.count_if(F.col("installs") >= 1_000_000).cast("bigint").alias("apps_over_1m_installs"),
    )
    top = category_ranking(df.where(F.col("category").isNotNull()), 1)
    top_name = top.select(F.first("category")).scalar()
    top_count = top.select(F.first("_rows").cast("bigint")).scalar()
    return main.select("*", top_name.alias("top_category"), top_count.alias("top_category_count"))


def value_distribution(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count and share of each non-null value of each column (exact comparison)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = Window.partitionBy("column_name")
    return counts.select("column_name", "value", F.col("count").cast("bigint"),
                         (F.col("count") / F.sum("count").over(totals)).alias("share"))


def boolean_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)]


def _unpivot_one_row(row: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn a one-row aggregate with ``<name>__<field>`` columns into one row per name."""
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"),
                 *[F.col(f"`{n}__{fld}`").alias(fld) for fld in fields])
        for n in names])).alias("r")).select("r.*")


def flag_shares(df: DataFrame) -> DataFrame:
    cols = boolean_columns(df)
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c)).alias(f"{c}__true_count") for c in cols])
    per = agg.select(*[F.col(f"{c}__true_count") for c in cols],
                     *[(100.0 * F.col(f"{c}__true_count") / F.col("_n")).alias(f"{c}__true_pct")
                       for c in cols])
    out = _unpivot_one_row(per, cols, ["true_count", "true_pct"])
    return out.select("column_name", F.col("true_count").cast("bigint"), "true_pct")


def distinct_values(c: Column, dtype: T.DataType) -> Column:
    """The number of distinct non-null values of a text or flag column.

    Flags need their range only, and texts are compared by digest, so that long
    ones don't travel.
    """
    if isinstance(dtype, T.BooleanType):
        return F.when(F.count(c) == 0, 0).when(F.min(c) == F.max(c), 1).otherwise(2)
    return F.count_distinct(F.md5(c))


def dataset_summary(df: DataFrame) -> DataFrame:
    """Per column: type, nulls, distinct values (text and flags) or numeric range."""
    fields = profiled_fields(df)
    exprs = [F.count(F.lit(1)).alias("_n")]
    for f in fields:
        c = F.col(f"`{f.name}`")
        exprs.append(F.count_if(c.isNull()).alias(f"{f.name}__null_count"))
        if isinstance(f.dataType, (T.StringType, T.BooleanType)):
            exprs.append(distinct_values(c, f.dataType).cast("bigint").alias(f"{f.name}__distinct_count"))
        else:
            exprs.append(F.lit(None).cast("bigint").alias(f"{f.name}__distinct_count"))
        if isinstance(f.dataType, (T.LongType, T.DoubleType, T.IntegerType)):
            exprs.append(F.min(c).cast("double").alias(f"{f.name}__min_value"))
            exprs.append(F.max(c).cast("double").alias(f"{f.name}__max_value"))
        else:
            exprs.append(F.lit(None).cast("double").alias(f"{f.name}__min_value"))
            exprs.append(F.lit(None).cast("double").alias(f"{f.name}__max_value"))
    row = df.agg(*exprs)
    names = [f.name for f in fields]
    long = row.select("_n", F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"),
                 *[F.col(f"`{n}__{k}`").alias(k)
                   for k in ["null_count", "distinct_count", "min_value", "max_value"]])
        for n in names])).alias("r")).select("_n", "r.*")
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in fields], "column_name string, data_type string")
    return (long.join(F.broadcast(types), "column_name")
            .select("column_name", "data_type", F.col("_n").cast("bigint").alias("total_rows"),
                    F.lit(len(fields)).cast("bigint").alias("total_columns"),
                    F.col("null_count").cast("bigint"),
                    (100.0 * F.col("null_count") / F.col("_n")).alias("null_pct"),
                    F.col("distinct_count").cast("bigint"), "min_value", "max_value"))


def quartiles(x) -> Column:
    """The exact quartiles as one array, from one count of the values."""
    return F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))


def describe_numeric(df: DataFrame) -> DataFrame:
    """Type and nulls of every column; count, mean, std and exact quartiles of numeric ones."""
    fields = profiled_fields(df)
    stats = ["count", "mean", "std", "min", "quartiles", "max"]
    exprs = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        exprs.append(F.count_if(c.isNull()).alias(f"{f.name}__null_count"))
        if is_numeric(f.dataType):
            x = c.cast("double")
            exprs += [F.count(x).cast("bigint").alias(f"{f.name}__count"),
                      F.avg(x).alias(f"{f.name}__mean"),
                      F.stddev_samp(x).alias(f"{f.name}__std"),
                      F.min(x).alias(f"{f.name}__min"),
                      quartiles(x).alias(f"{f.name}__quartiles"),
                      F.max(x).alias(f"{f.name}__max")]
        else:
            exprs += [F.lit(None).cast("bigint").alias(f"{f.name}__count")]
            exprs += [F.lit(None).cast("array<double>" if s == "quartiles" else "double").alias(f"{f.name}__{s}")
                      for s in stats[1:]]
    row = df.agg(*exprs)
    long = _unpivot_one_row(row, [f.name for f in fields], ["null_count", *stats])
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in fields], "column_name string, data_type string")
    return (long.join(F.broadcast(types), "column_name")
            .select("column_name", "data_type", F.col("null_count").cast("bigint"),
                    F.col("count").cast("bigint"), "mean", "std", "min",
                    *[F.col("quartiles")[i].alias(q) for i, q in enumerate(["q25", "q50", "q75"])], "max"))


def install_statistics(df: DataFrame, installs: str = "installs") -> DataFrame:
    x = F.col(installs)
    return df.agg(F.median(x).cast("double").alias("median_installs"),
                  F.avg(x).alias("mean_installs"),
                  F.percentile(x, F.lit(0.99)).cast("double").alias("p99_installs"),
                  F.count_if(x >= 1_000_000).cast("bigint").alias("over_1m"),
                  F.count_if(x >= 100_000_000).cast("bigint").alias("over_100m"))


def box_stats(df: DataFrame, group: str | list[str], value: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per group (one column or several).

    Pass one computes exact quartiles per group. Pass two joins the per-group
    fences back and takes conditional min, max and counts; both passes
    aggregate map-side, so a hot group is never gathered in one task.
    """
    group = [group] if isinstance(group, str) else list(group)
    rows = df.where(F.col(value).isNotNull()).select(*group, value)
    q = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), quartiles(value).alias("_q")).select(
        *group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q1", "median", "q3"])])
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    fences = q.select(*group, "_lo", "_hi")
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    w = (rows.join(fences, group)
         .groupBy(*group).agg(F.min(F.when(inside, v)).alias("lower_whisker"),
                             F.max(F.when(inside, v)).alias("upper_whisker"),
                             F.count_if(~inside).alias("outliers")))
    return (q.join(w, group)
            .select(*group, F.col("n").cast("bigint"), "q1", "median", "q3",
                    F.col("lower_whisker").cast("double"), F.col("upper_whisker").cast("double"),
                    F.col("outliers").cast("bigint")))


def histogram(df: DataFrame, column: str, bins: int, variant: str | None = None) -> DataFrame:
    """Equal-width bins from min to max, last bin closed, empty bins kept.

    The range is a one-row aggregate used as a scalar subquery; bin counts
    are one aggregation; the bin frame has ``bins`` rows.
    """
    x = F.col(column).cast("double")
    data = df.where(x.isNotNull()).select(x.alias("_x"))
    lo = data.select(F.min("_x")).scalar()
    hi = data.select(F.max("_x")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_x") - lo) / width).cast("int") + 1, F.lit(bins)))
    counts = data.groupBy(raw_bin.alias("bin")).agg(F.count(F.lit(1)).alias("_count"))
    frame = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    frame = frame.where(lo.isNotNull())
    out = (frame.join(F.broadcast(counts), "bin", "left")
           .select("bin",
                   (lo + (F.col("bin") - 1) * width).alias("lower"),
                   F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("upper"),
                   F.coalesce(F.col("_count"), F.lit(0)).cast("bigint").alias("count")))
    if variant is not None:
        out = out.select(F.lit(variant).alias("variant"), "*")
    return out


def permission_stats(df: DataFrame) -> DataFrame:
    rated = df.where(F.col("rating") > 0)
    return (rated.groupBy("permission_count").agg(
        round_half_up(F.avg("rating"), 3).alias("rating_mean"),
        round_half_up(F.stddev_samp("rating"), 3).alias("rating_std"),
        F.count(F.lit(1)).cast("bigint").alias("rating_count"),
        round_half_up(F.avg(F.col("installs").cast("double")), 3).alias("installs_mean"),
        round_half_up(F.avg("price"), 3).alias("price_mean")))


def top_categories(df: DataFrame, k: int = 10, category: str = "category") -> DataFrame:
    ranked = category_ranking(df, k, category)
    return ranked.select(F.col("_category_rank").cast("int").alias("rank"), category,
                         F.col("_rows").cast("bigint").alias("count"))


def top_installed(df: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(df, k, [F.desc("installs"), F.asc("_row_id")])
    return ranked.select(F.col("rank").cast("int"), "_row_id", "name", "category", "installs", "rating")


def validity_counts(df: DataFrame) -> DataFrame:
    """Rows passing each named filter, all in one aggregate."""
    names = FILTER_NAMES
    row = df.agg(*[F.count_if(F.coalesce(row_filter(n), F.lit(False))).alias(n) for n in names])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("filter"), F.col(n).cast("bigint").alias("rows")) for n in names]))
        .alias("r")).select("r.*")


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-null; NULL when either is constant.

    Built from ``regr_sxy``, ``regr_sxx`` and ``regr_syy`` (pairwise-complete by
    definition) so a constant column gives NULL instead of an error.
    """
    sxy = F.regr_sxy(b, a)
    sxx = F.regr_sxx(b, a)
    syy = F.regr_syy(b, a)
    denom = F.sqrt(sxx * syy)
    return F.when(denom > 0, sxy / denom)
