"""Forecasts of monthly counts by exponential smoothing with a trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start, utc_date

#: How fast the level and the trend follow new months; each app takes the pair that would have served it best.
LEVEL_RATES = [i / 10 for i in range(1, 10)]
TREND_RATES = [i / 10 for i in range(6)]


def _smoothed(counts: Column, level_rate: float, trend_rate: float) -> Column:
    """``error``, the sum of squared errors rounded to six decimals, the rates, and where level and trend end."""
    start = F.struct(F.element_at(counts, 1).alias("level"), F.lit(0.0).alias("trend"), F.lit(0.0).alias("squares"))

    def step(state: Column, y: Column) -> Column:
        expected = state["level"] + state["trend"]
        level = level_rate * y + (1 - level_rate) * expected
        return F.struct(level.alias("level"), (trend_rate * (level - state["level"]) + (1 - trend_rate) * state["trend"]).alias("trend"),
                        (state["squares"] + (y - expected) * (y - expected)).alias("squares"))

    return F.aggregate(F.slice(counts, F.lit(2), F.size(counts)), start, step, lambda end: F.struct(
        F.round(end["squares"], 6).alias("error"), F.lit(level_rate).alias("level_rate"), F.lit(trend_rate).alias("trend_rate"),
        end["level"].alias("level"), end["trend"].alias("trend"), end["squares"].alias("squares")))


def popularity_forecast(reviews: DataFrame, months: int = 3, least: int = 12) -> DataFrame:
    """How many reviews each app will get in each of the ``months`` after the latest month of ``reviews``.

    ``reviews`` has one row for each review, with ``app_name`` and ``posted_at``. An
    app's series runs from its first month with a review to the latest of all, with 0
    for months without any; apps with fewer than ``least`` months are left out.
    ``rmse`` is the error of the forecasts for one month ahead so far.
    """
    month = month_start(utc_date("posted_at"))
    monthly = reviews.groupBy("app_name", month.alias("month")).agg(F.count("*").alias("n"))
    latest = monthly.agg(F.max("month").alias("latest"))
    place = F.months_between("latest", "month").cast("int")  # months before the latest
    series = (monthly.crossJoin(F.broadcast(latest))  # one row
              .groupBy("app_name", "latest").agg(F.max(place).alias("first"), F.map_from_entries(F.collect_list(F.struct(place, "n"))).alias("n"))
              .where(F.col("first") >= least - 1))
    counts = F.transform(F.sequence("first", F.lit(0), F.lit(-1)), lambda back: F.coalesce(F.col("n")[back], F.lit(0)).cast("double"))
    best = F.array_min(F.array(*[_smoothed(F.col("counts"), a, c) for a in LEVEL_RATES for c in TREND_RATES]))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead")
    return (series.select("app_name", "latest", "first", counts.alias("counts")).select("app_name", "latest", "first", best.alias("best"))
            .select("app_name", "latest", "first", "best", ahead)
            .select("app_name", F.add_months("latest", F.col("ahead")).alias("month"),
                    F.greatest(F.lit(0.0), F.col("best.level") + F.col("ahead") * F.col("best.trend")).alias("forecast"),
                    F.sqrt(F.col("best.squares") / F.col("first")).alias("rmse")))
