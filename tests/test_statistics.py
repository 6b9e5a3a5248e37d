"""Statistics and profile tables on small made-up tables with answers worked out by hand."""

import hashlib

import pytest

from marketlens.functions.numbers import compact_number
from marketlens.operators import approx, stats
from marketlens.operators.ml import features
from marketlens.sources.files import file_manifest


@pytest.fixture(scope="module")
def table(spark):
    rows = [(1, "a", True, 1.0, 10), (2, "b", False, 2.0, 20), (3, "b", None, 3.0, None), (4, None, True, 4.0, 40)]
    return spark.createDataFrame(rows, "_row_id bigint, word string, flag boolean, x double, y bigint").cache()


def by(df, *keys):
    return {tuple(row[k] for k in keys) if len(keys) > 1 else row[keys[0]]: row for row in df.collect()}


@pytest.mark.parametrize("number, text", [
    (123, "123.00"), (1234, "1.23K"), (1234567, "1.23M"), (1234567890, "1.23B"), (0, "0.00"), (-2500, "-2.50K"), (999, "999.00"), (None, None)])
def test_compact_numbers(spark, number, text):
    row = spark.createDataFrame([(number,)], "n bigint").select(compact_number("n", 2).alias("text")).first()
    assert row.text == text


def test_dataset_summary(table):
    rows = by(stats.dataset_summary(table), "column_name")
    assert set(rows) == {"word", "flag", "x", "y"}
    assert {name: row.distinct_count for name, row in rows.items()} == {"word": 2, "flag": 2, "x": None, "y": None}
    assert (rows["y"].null_count, rows["y"].null_pct, rows["y"].min_value, rows["y"].max_value, rows["y"].total_rows) == (1, 25, 10, 40, 4)


def test_distinct_flags(spark):
    flags = spark.createDataFrame([(None, True, True), (None, None, False)], "none boolean, one boolean, two boolean")
    row = flags.agg(*[stats.distinct_values(flags[f.name], f.dataType).alias(f.name) for f in flags.schema]).first()
    assert tuple(row) == (0, 1, 2)


def test_describe_numeric(table):
    rows = by(stats.describe_numeric(table), "column_name")
    x = rows["x"]
    assert (x["count"], x.mean, x.min, x.q25, x.q50, x.q75, x.max) == (4, 2.5, 1, 1.75, 2.5, 3.25, 4)
    assert x.std == pytest.approx((5 / 3) ** 0.5)
    assert (rows["word"].null_count, rows["word"]["count"], rows["word"].q50) == (1, None, None)


def test_box_stats_by_two_columns(spark):
    rows = [(g, h, float(v)) for g in "ab" for h in "xy" for v in (1, 2, 3, 4, 100)] + [("a", "x", None)]
    found = by(stats.box_stats(spark.createDataFrame(rows, "g string, h string, v double"), ["g", "h"], "v"), "g", "h")
    assert len(found) == 4 and all((row.n, row.median, row.upper_whisker, row.outliers) == (5, 3, 4, 1) for row in found.values())


def test_approximate_statistics_keep_their_bounds(spark):
    rows = spark.range(20_000).selectExpr("id", "cast(id % 5000 as string) word", "if(id % 4 = 0, 'a', 'b') g", "cast(id as double) v")
    for row in approx.approx_quantiles(rows, "v", [0.25, 0.99], 0.001).collect():
        assert abs(row.value - row.probability * 20_000) <= 21
    assert abs(by(approx.approx_distinct_counts(rows, 0.01), "column_name")["word"].approx_distinct - 5000) < 200
    groups = by(approx.approx_group_quartiles(rows, "g", "v", 0.01), "g")
    assert groups["a"].n == 5000 and abs(groups["a"].median - 10_000) <= 201


def test_feature_roles(spark):
    rows = spark.range(150).selectExpr(
        "id as _row_id", "concat('app', id) as app_id", "cast(id % 99 as string) as few", "cast(id % 100 as string) as many",
        "id % 2 = 0 as flag", "cast(id as double) as x", "'High' as popularity_class")
    roles = {row.column_name: (row.role, row.distinct_count) for row in features.feature_roles(rows, "popularity_class").collect()}
    assert roles == {"app_id": ("excluded", None), "few": ("categorical", 99), "many": ("high_cardinality", 100),
                     "flag": ("categorical", 2), "x": ("numeric", None), "popularity_class": ("excluded", None)}


def test_file_manifest(spark, tmp_path):
    (tmp_path / "part").mkdir()
    for name in ("a.bin", "part/b.bin", "_hidden", ".hidden"):
        (tmp_path / name).write_bytes(name.encode())
    found = {row.path: (row.length, row.sha1) for row in file_manifest(spark, str(tmp_path), "sha1").collect()}
    assert found == {name: (len(name), hashlib.sha1(name.encode()).hexdigest()) for name in ("a.bin", "part/b.bin")}
    with pytest.raises(ValueError):
        file_manifest(spark, str(tmp_path), "crc")
    with pytest.raises(Exception):
        file_manifest(spark, str(tmp_path / "missing"))
