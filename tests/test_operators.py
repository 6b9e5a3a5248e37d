"""Rules of single operators, on small tables with answers worked out by hand."""

import hashlib

import pytest

from marketlens.operators import stats
from marketlens.operators.dedup import first_per_key
from marketlens.operators.ordering import seeded_sample
from marketlens.plans import exploration
from marketlens.streaming.reviews import written_rows


def test_first_row_of_each_key_keeps_its_own_nulls(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "a", "x"), (3, None, "y"), (4, None, "z"), (5, "b", "w")], "id int, key string, v string")
    assert sorted(map(tuple, first_per_key(rows, "key", "id").collect())) == [(1, "a", None), (3, None, "y"), (5, "b", "w")]


def test_category_ratings_read_no_texts(spark, small_dir):
    plan = exploration.category_rating_stats(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any("description" in line or "reviews" in line for line in schemas)


@pytest.mark.parametrize("n", [0, 1, 70, 500])
def test_sample_has_the_smallest_digests(spark, n):
    rows = spark.range(300).withColumnRenamed("id", "_row_id")
    expected = sorted(range(300), key=lambda i: hashlib.md5(f"{i}_42".encode()).hexdigest())[:n]
    assert sorted(row._row_id for row in seeded_sample(rows, n).collect()) == sorted(expected)


def test_box_stats_leave_outliers_outside_the_whiskers(spark):
    rows = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 100)], "g string, v double")
    row = stats.box_stats(rows, "g", "v").first()
    assert (row.q1, row.median, row.q3, row.lower_whisker, row.upper_whisker, row.outliers) == (2, 3, 4, 1, 4, 1)


def test_a_broken_stream_table_is_an_error_and_a_missing_one_is_empty(spark, tmp_path):
    assert written_rows(spark, str(tmp_path / "none"), "a int", ["a"]).count() == 0
    (tmp_path / "part-0.parquet").write_text("not a table, made up for this test")
    with pytest.raises(Exception):
        written_rows(spark, str(tmp_path), "a int", ["a"]).count()
