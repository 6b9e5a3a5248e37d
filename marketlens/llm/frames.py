"""New columns worked out from whole texts, for tables with any other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketlens.llm.text import chunks


def with_text_columns(docs: DataFrame, new: str, work: Callable[[pa.RecordBatch], list[pa.Array]], read: tuple[str, ...] = ("text",)) -> DataFrame:
    """``docs`` with the columns ``new`` (names and types, as in SQL), which ``work`` returns for each batch.

    Batches hold about half a megabyte of the first column in ``read``, or one longer
    text. Columns that ``work`` doesn't read may have any name, dots included: they
    pass through under numbers.
    Older columns with the new names are replaced.
    """
    fields = StructType.fromDDL(new).fields
    docs = docs.drop(*[field.name for field in fields])
    names = docs.columns
    passed = docs.toDF(*[name if name in read else f"_{i}" for i, name in enumerate(names)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, read[0]):
            yield pa.RecordBatch.from_arrays([*batch.columns, *work(batch)], [*batch.schema.names, *(field.name for field in fields)])

    return passed.mapInArrow(add, StructType([*passed.schema.fields, *fields])).toDF(*names, *[field.name for field in fields])
