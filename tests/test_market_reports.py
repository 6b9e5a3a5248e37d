"""Forecasts, feature comparisons and competitor reports, against direct computations."""

import datetime
import itertools
import math
import random
import statistics

import pytest

from marketlens.operators.competition import competitor_report
from marketlens.operators.forecast import popularity_forecast
from marketlens.operators.impact import feature_impact


def test_forecast_takes_the_rates_that_would_have_served_best(spark):
    draw = random.Random(5)
    series = {"steady": [4] * 14, "growing": list(range(1, 19)), "gaps": [3, 0, 0, 7, 0, 1, 0, 0, 0, 2, 5, 0, 0], "young": [5] * 11,
              "ended": [9] * 9 + [0] * 9, "mixed ": [draw.randint(0, 9) or 1 for _ in range(18)]}
    rows = []
    for app, counts in series.items():
        for back, n in enumerate(reversed(counts)):
            month = 2024 * 12 + 11 - back
            rows += [(app, datetime.datetime(month // 12, month % 12 + 1, 1 + i % 28, tzinfo=datetime.timezone.utc)) for i in range(n)]
    found = {(r.app_name, r.month): r for r in popularity_forecast(spark.createDataFrame(rows, "app_name string, posted_at timestamp")).collect()}
    assert {app for app, _ in found} == set(series) - {"young"} and len(found) == 15
    for app, counts in series.items():
        if app == "young":
            continue
        best = None
        for a, c in itertools.product([i / 10 for i in range(1, 10)], [i / 10 for i in range(6)]):
            level, trend, squares = float(counts[0]), 0.0, 0.0
            for y in counts[1:]:
                expected = level + trend
                squares += (y - expected) ** 2
                new = a * y + (1 - a) * expected
                level, trend = new, c * (new - level) + (1 - c) * trend
            best = min(best or (math.inf,), (round(squares, 6), a, c, level, trend, squares))
        for ahead in (1, 2, 3):
            row = found[app, datetime.date(2025, ahead, 1)]
            assert row.forecast == pytest.approx(max(0, best[3] + ahead * best[4]), abs=1e-9)
            assert row.rmse == pytest.approx(math.sqrt(best[5] / (len(counts) - 1)), abs=1e-9)


def test_features_are_compared_within_categories(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["A", "B", "C", None]), draw.random() < 0.4, draw.choice([True, False, None]), None, draw.choice([None, 1.0, 2.5, 5.0]), draw.random() * 9)
            for _ in range(400)] + [("lone", True, False, None, 3.0, 3.0)]
    features, outcomes = ["paid", "large", "unknown"], ["rating", "installs"]
    found = feature_impact(spark.createDataFrame(rows, "category string, paid boolean, large boolean, unknown boolean, rating double, installs double"), features, outcomes)
    found = {(r.feature, r.outcome): r for r in found.collect()}
    assert set(found) == set(itertools.product(features, outcomes))
    for (i, feature), (j, outcome) in itertools.product(enumerate(features, 1), enumerate(outcomes, 4)):
        parts = []
        for category in {r[0] for r in rows}:
            with_it, without = ([r[j] for r in rows if r[0] == category and r[i] is held and r[j] is not None] for held in (True, False))
            if min(len(with_it), len(without)) >= 2:
                parts.append((len(with_it), len(without), statistics.mean(with_it) - statistics.mean(without),
                              statistics.variance(with_it) / len(with_it) + statistics.variance(without) / len(without)))
        row, total = found[feature, outcome], sum(a + b for a, b, _, _ in parts)
        assert (row.rows_with, row.rows_without) == (sum(p[0] for p in parts), sum(p[1] for p in parts))
        if not parts:
            assert row.effect is None and row.std_error is None and row.low is None and row.high is None
            continue
        effect = sum((a + b) / total * d for a, b, d, _ in parts)
        error = math.sqrt(sum(((a + b) / total) ** 2 * v for a, b, _, v in parts))
        assert (row.effect, row.std_error, row.low, row.high) == pytest.approx((effect, error, effect - 1.96 * error, effect + 1.96 * error))


def test_competitors_are_compared_by_the_values_they_have(spark):
    listings = [(1, 4.0, 2.0, 100, 0.5), (2, 19.0, 0.0, 500, None), (3, 3.0, 1.0, 100, 0.1), (4, 5.0, 6.0, 900, -0.3), (5, None, None, 0, None)]
    similar = [(1, 2, 3), (1, 1, 2), (1, 3, 4), (2, 1, 5), (5, 1, 1), (5, 2, 3)]
    report = competitor_report(spark.createDataFrame(similar, "_row_id long, rank int, similar_row_id long"),
                               spark.createDataFrame(listings, "_row_id long, rating double, price double, installs long, mean_compound double"))
    found = {r._row_id: tuple(r)[1:] for r in report.collect()}
    assert found == {1: ([2, 3, 4], 0.0, 1.0, 3, pytest.approx(0.6)), 2: ([5], None, None, 1, None), 5: ([1, 3], None, None, 3, None)}
