"""The marketplace's CSV exports: listing files with store headers, and flat review files.

Every field is read as text under a declared schema (nothing is inferred),
with quoted multi-line fields. Header names are matched exactly, as exported.
The row id is the listing's position in the export: files in path order, rows
in file order, numbered by a distributed dense ordinal rather than a
single-partition window.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.ordering import dense_ordinal
from marketlens.sources.catalog import UNIFIED_COLUMNS

# Store export headers and the catalog field each one becomes.
CSV_HEADERS = {
    "App": "name",
    "Category": "category",
    "Rating": "rating",
    "Reviews": "rating_count",
    "Installs": "installs",
    "Price": "price",
    "Content Rating": "content_rating",
    "Size": "size",
    "Last Updated": "last_updated",
    "Android Ver": "android_version_min",
}

# Values for catalog fields the export does not carry.
TEXT_DEFAULT = "Unknown"
DESCRIPTION_DEFAULT = "No description available"

# Review text columns, in order of preference; otherwise the second column.
REVIEW_TEXT_HEADERS = ["Translated_Review", "Review"]


class NoCsvFiles(FileNotFoundError):
    """Raised when an export folder holds no CSV file."""


def _csv_reader(spark: SparkSession):
    return spark.read.option("multiLine", True).option("escape", '"')


def _read_text_csv(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """All rows as text under positional names ``_c0``.., with the export's header names.

    Headers are taken from the first line and applied by position, because
    Spark matches column names without regard to case and the export can hold
    both ``Reviews`` (a count) and ``reviews`` (the review texts).
    """
    try:
        first = _csv_reader(spark).option("header", False).csv(path).limit(1).collect()
    except AnalysisException as exc:
        raise NoCsvFiles(f"no CSV file under {path}") from exc
    if not first:
        raise NoCsvFiles(f"no CSV file under {path}")
    headers = [h if h is not None else "" for h in first[0]]
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(headers))])
    raw = _csv_reader(spark).schema(schema).option("header", True).option("enforceSchema", True).csv(path)
    return raw, headers


def with_export_order(df: DataFrame, out: str = "_row_id") -> DataFrame:
    """Add the 0-based position of each row in the export (file path, then row within the file).

    Multi-line CSV files are read whole, one file per task at most, so the
    increasing id follows the row order inside each file.
    """
    tagged = df.withColumn("_file", F.input_file_name()).withColumn("_seq", F.monotonically_increasing_id())
    return dense_ordinal(tagged, ["_file", "_seq"], out).drop("_file", "_seq")


def catalog_fields(headers: list[str]) -> dict[str, int]:
    """The position of each catalog field that an export with ``headers`` carries; the first of equal names counts."""
    present = {}
    for i, h in enumerate(headers):
        name = CSV_HEADERS.get(h, h)
        if name in UNIFIED_COLUMNS:
            present.setdefault(name, i)
    return present


def default_value(name: str) -> Column:
    """What a catalog field holds if the export doesn't carry it; ``app_id`` is the row id as text."""
    defaults = {
        "app_id": F.col("_row_id").cast("string"),
        "permissions": F.lit(None).cast("string"),
        "description": F.lit(DESCRIPTION_DEFAULT),
        "reviews": F.array().cast("array<string>"),
    }
    return defaults.get(name, F.lit(TEXT_DEFAULT))


def field_value(name: str, text: Column) -> Column:
    """The value of a catalog field from its text in the export; reviews are a JSON list."""
    return F.from_json(text, "array<string>") if name == "reviews" else text


def unify_csv(raw: DataFrame, headers: list[str]) -> DataFrame:
    """Rename the store headers, fill absent fields, drop the rest, fix the order.

    ``raw`` holds positional columns ``_c0``.. named by ``headers`` and must
    carry ``_row_id``.
    """
    present = catalog_fields(headers)
    return raw.select("_row_id", *[
        (field_value(name, F.col(f"_c{present[name]}")) if name in present else default_value(name)).alias(name)
        for name in UNIFIED_COLUMNS])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each export file: its id, their place in it, and their text by catalog field."""
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"].to_pylist()):
            lines = (line for line in csv.reader(io.StringIO(content or "", newline="")) if len(line) > 1 or "".join(line).strip())
            present = catalog_fields(next(lines, []))
            rows = [[(name, (line[i] or None) if i < len(line) else None) for name, i in present.items()] for line in lines]
            yield pa.RecordBatch.from_pydict({
                "file_id": pa.array([file_id] * len(rows), pa.int64()), "place": pa.array(range(len(rows)), pa.int64()),
                "fields": pa.array(rows, pa.map_(pa.string(), pa.string()))})


def read_stored_exports(files: DataFrame) -> DataFrame:
    """The unified catalog from export files held in a table (file_id, content), one whole file in each row.

    Every file has its own header line, so files may lack columns or order them
    differently. Rows are numbered by file id, then by their place in the file. Blank
    lines are no records; a record that is too short leaves its last fields null.
    """
    records = files.select("file_id", "content").mapInArrow(_records, "file_id bigint, place bigint, fields map<string, string>")
    fields = F.col("fields")
    return dense_ordinal(records, ["file_id", "place"], "_row_id").select("_row_id", *[
        F.when(F.map_contains_key(fields, name), field_value(name, fields[name])).otherwise(default_value(name)).alias(name)
        for name in UNIFIED_COLUMNS])


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The unified catalog (``_row_id`` plus the 14 fields as text) from a folder of CSV exports."""
    raw, headers = _read_text_csv(spark, path)
    return unify_csv(with_export_order(raw), headers)


def read_reviews_csv(spark: SparkSession, path: str, min_chars: int = 10) -> DataFrame:
    """Flat reviews (app_name, review_text) with text longer than ``min_chars`` characters."""
    raw, headers = _read_text_csv(spark, path)
    text = next((headers.index(c) for c in REVIEW_TEXT_HEADERS if c in headers), None)
    if text is None:
        if len(headers) < 2:
            raise ValueError("a review export needs a text column")
        text = 1
    app = headers.index("App") if "App" in headers else 0
    return (raw.select(F.col(f"_c{app}").alias("app_name"), F.col(f"_c{text}").alias("review_text"))
            .where(F.col("review_text").isNotNull() & (F.length("review_text") > min_chars)))
