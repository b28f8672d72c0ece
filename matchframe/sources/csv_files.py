"""Deliveries as headed CSV files, read into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Quotes inside quoted fields are doubled; spaces and line breaks belong to the value.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "enforceSchema": "false",
}


def _typed(name: str, dtype: T.DataType) -> Column:
    """A text field as ``dtype``; text that can't be read as such is null. Whole numbers may be written as ``2.0``."""
    text = F.col(f"`{name}`")
    if isinstance(dtype, T.StringType):
        return text.alias(name)
    value = text.try_cast(dtype)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        number = text.try_cast("decimal(38, 10)")
        value = F.coalesce(value, F.when(number == F.floor(number), number).try_cast(dtype))
    return value.alias(name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One delivery (a file or a folder of files with the same header) with the columns of ``schema``.

    Columns are found by the names in the header, in whatever order they
    come; others are ignored, and a missing one raises. Empty fields are null. A
    file is read by one task, because line breaks may stand inside quotes, so
    large deliveries should come in several files.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    missing = [f.name for f in schema if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return raw.select(*(_typed(f.name, f.dataType) for f in schema))
