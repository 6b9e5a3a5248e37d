"""CSV export source: a round trip of the listing table through store-style CSV files."""

import json
import os

import pandas as pd
import pytest

from marketlens.plans.catalog import unified_catalog
from marketlens.sources import csv_export as CX


def _export(frame: pd.DataFrame, folder: str, files: int = 3) -> None:
    """Write ``frame`` in row order as ``files`` CSV files named in that order."""
    os.makedirs(folder, exist_ok=True)
    size = -(-len(frame) // files)
    for i in range(files):
        part = frame.iloc[i * size:(i + 1) * size]
        part.to_csv(os.path.join(folder, f"part-{i:03d}.csv"), index=False, quoting=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_csv_round_trip(spark, tmp_path, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    unified = unified_catalog(spark, data_dir).toPandas().sort_values("_row_id").reset_index(drop=True)
    export = unified.drop(columns=["_row_id"]).rename(columns={v: k for k, v in CX.CSV_HEADERS.items()})
    export["reviews"] = [None if r is None else json.dumps(list(r)) for r in export["reviews"]]
    _export(export, str(tmp_path / "export"))

    got = CX.read_catalog_csv(spark, str(tmp_path / "export")).toPandas().sort_values("_row_id")
    assert list(got.columns) == ["_row_id"] + list(CX.UNIFIED_COLUMNS)
    assert got["_row_id"].tolist() == list(range(len(unified)))
    for col in CX.UNIFIED_COLUMNS:
        if col == "reviews":
            left = [None if v is None else list(v) for v in got[col]]
            right = [None if v is None else list(v) for v in unified[col]]
        else:
            # pandas writes a missing value as an empty field, which CSV reads back as null.
            left = [None if v is None or v == "" else v for v in got[col]]
            right = [None if v is None or v == "" else v for v in unified[col]]
        assert left == right, col


def test_absent_columns_get_defaults(spark, tmp_path):
    # Made-up rows for the test, with a quoted comma and a line break inside a field.
    frame = pd.DataFrame({"App": ["Alpha, the app", "Beta\nTwo"], "Category": ["TOOLS", "GAME"],
                          "Extra": ["x", "y"]})
    _export(frame, str(tmp_path / "few"), files=1)
    rows = CX.read_catalog_csv(spark, str(tmp_path / "few")).orderBy("_row_id").collect()
    assert [r.name for r in rows] == ["Alpha, the app", "Beta\nTwo"]
    assert [r.app_id for r in rows] == ["0", "1"]
    assert rows[0].rating == "Unknown" and rows[0].description == CX.DESCRIPTION_DEFAULT
    assert rows[0].reviews == [] and rows[0].permissions is None
    assert "Extra" not in rows[0].asDict()


def test_missing_export_is_an_error(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    with pytest.raises(Exception):
        CX.read_catalog_csv(spark, str(tmp_path / "empty"))


def test_review_csv_picks_text_column_and_length(spark, tmp_path):
    # Made-up reviews for the test.
    frame = pd.DataFrame({"App": ["A", "A", "B"], "Translated_Review": ["short", "long enough text", None],
                          "Sentiment": ["x", "y", "z"]})
    _export(frame, str(tmp_path / "reviews"), files=1)
    rows = CX.read_reviews_csv(spark, str(tmp_path / "reviews")).collect()
    assert [(r.app_name, r.review_text) for r in rows] == [("A", "long enough text")]


def test_csv_sink_writes_parts_in_parallel_and_round_trips(spark, tmp_path):
    from marketlens.sources.sinks import write_csv
    # Made-up review texts with quotes, commas, line breaks, edge white space and nulls.
    rows = [(i, f"app {i % 7}", text) for i, text in enumerate(
        ['plain', 'has, comma', 'says "great"', 'two\nlines', '  padded  ', None, '', 'ünïcode ✓'] * 5)]
    df = spark.createDataFrame(rows, "position int, app_id string, review_text string").repartition(4)
    path = write_csv(df, str(tmp_path / "scores_csv"))
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) > 1
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(df.schema).csv(path))
    key = lambda r: r.position
    got = sorted(back.collect(), key=key)
    want = sorted(df.collect(), key=key)
    # CSV has no way to tell an empty string from a null; both read back as null.
    assert [(r.position, r.app_id, r.review_text or None) for r in got] == \
           [(r.position, r.app_id, r.review_text or None) for r in want]
