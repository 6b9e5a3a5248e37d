"""Export files held in a table, and what a new export changes in the catalog."""

import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators.changes import COMPARED_FIELDS, export_changes
from marketlens.plans import catalog
from marketlens.sources import csv_export as CX
from marketlens.sources import tables


def test_stored_exports_equal_files_read_one_by_one(spark, sf_dir):
    expected = []
    for file in tables.listing_files(spark, sf_dir).orderBy("file_id").collect():
        frame = pd.read_csv(io.StringIO(file.content, newline=""), dtype=str, keep_default_na=False)
        for record in frame.to_dict("records"):
            expected.append([(record[h] if isinstance(record[h], str) and record[h] else None) if h in record else "Unknown"
                             for h in CX.CSV_HEADERS])
    found = catalog.catalog_csv_ingest(spark, sf_dir).orderBy("_row_id").collect()
    assert [row._row_id for row in found] == list(range(len(expected)))
    assert [[row[name] for name in CX.CSV_HEADERS.values()] for row in found] == expected
    assert all(row.app_id == str(row._row_id) and row.reviews == [] and row.permissions is None for row in found)


def test_odd_export_files(spark):
    # Made-up files: none, only a header, other column order and line ends, short and blank lines, a very long field.
    files = [(5, ""), (4, "App,Rating\n"), (3, 'Rating,App\r\n4.5,"A, ""b""\r\nc"\r\n\r\n4\r\n'),
             (2, f"App,Extra,reviews\n{'x' * 200_000},1,\"[\"\"good\"\"]\"\n  \n,,")]
    found = CX.read_stored_exports(spark.createDataFrame(files, "file_id long, content string")).orderBy("_row_id").collect()
    assert [(row._row_id, row.name, row.rating, row.reviews) for row in found] == [
        (0, "x" * 200_000, "Unknown", ["good"]), (1, None, "Unknown", None), (2, 'A, "b"\r\nc', "4.5", []), (3, None, "4", [])]
    assert CX.read_stored_exports(spark.createDataFrame([], "file_id long, content string")).count() == 0


def _rows(spark, rows):
    return spark.createDataFrame(rows, "_row_id long, name string, category string, rating double, rating_count long, "
                                       "installs long, price double, content_rating string")


def test_each_app_is_added_removed_changed_or_same(spark):
    nan = float("nan")
    old = _rows(spark, [(7, "Gone", "A", 1.0, 1, 1, 0.0, "x"), (2, " Chess\t", "A", 4.0, 1, 5, 0.0, None),
                        (3, "chess", "B", 1.0, 9, 9, 9.0, "y"), (4, "Maps", "A", nan, 1, 1, 0.0, "x"),
                        (5, None, "A", 1.0, 1, 1, 0.0, "x"), (6, " \n", "A", 1.0, 1, 1, 0.0, "x")])
    new = _rows(spark, [(0, "MAPS", "A", nan, 1, 1, 0.0, "x"), (1, "CHESS", "A", 4.5, 1, 6, 0.0, "y"),
                        (2, "New", "A", 1.0, 1, 1, 0.0, "x"), (3, "new ", "C", 1.0, 1, 1, 0.0, "x"), (4, "", "A", 1.0, 1, 1, 0.0, "x")])
    assert sorted(map(tuple, export_changes(old, new).collect())) == [
        ("chess", "changed", 2, 1, ["rating", "installs", "content_rating"]), ("gone", "removed", 7, None, []),
        ("maps", "same", 4, 0, []), ("new", "added", None, 2, [])]
    assert export_changes(old.limit(0), new.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_changes_of_given_tables_match_a_direct_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    processed = catalog.processed_catalog(spark, data_dir)
    assert {row.status for row in export_changes(processed, processed).select("status").distinct().collect()} == {"same"}

    def by_name(rows):
        first = {}
        for row in rows.select("_row_id", "name", *COMPARED_FIELDS).orderBy("_row_id").collect():
            if row.name and row.name.strip():
                first.setdefault(row.name.strip().lower(), row)
        return first

    old, new = by_name(processed), by_name(catalog.parse_row_local(catalog.catalog_csv_ingest(spark, data_dir)))
    expected = {}
    for name in old.keys() | new.keys():
        a, b = old.get(name), new.get(name)
        fields = [field for field in COMPARED_FIELDS if a and b and a[field] != b[field]]
        expected[name] = ("added" if not a else "removed" if not b else "changed" if fields else "same",
                          a and a._row_id, b and b._row_id, fields)
    stored = catalog.export_changes(spark, data_dir)
    assert {row.app_key: tuple(row)[1:] for row in stored.collect()} == expected
    assert stored.count() == len(expected) and stored.where(F.col("status") == "changed").count() > 0
