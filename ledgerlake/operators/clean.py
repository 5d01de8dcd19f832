"""Cleaning raw ledger rows into the silver shape."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import blank_or_null, clean_int, extract_quarter
from ledgerlake.schema import (
    HISTORICALLY_EMPTY_COLUMNS,
    PERIOD,
    QUARTER,
    SILVER_COLUMNS,
    SOURCE_FILE,
    YEAR,
)


def with_source_file(df: DataFrame) -> DataFrame:
    """Tag rows read from files with the URI of their file (URL-encoded)."""
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def drop_columns(df: DataFrame, columns: Iterable[str] = HISTORICALLY_EMPTY_COLUMNS) -> DataFrame:
    """Drop the given columns whatever they hold."""
    return df.drop(*columns)


def raw_to_silver(df: DataFrame) -> DataFrame:
    """Loaded ledger rows in the silver shape.

    Year and period become ints, the quarter is taken from the file name, the
    historically empty columns are dropped.  One narrow projection: no filter,
    no dedup, no shuffle.
    """
    cleaned = {
        YEAR: clean_int(YEAR).alias(YEAR),
        PERIOD: clean_int(PERIOD).alias(PERIOD),
        QUARTER: extract_quarter(SOURCE_FILE).alias(QUARTER),
    }
    return df.select(*[cleaned.get(c, F.col(c)) for c in SILVER_COLUMNS])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty or white-space-only text becomes null in every string column;
    other values, their spaces included, are unchanged."""
    return df.select(
        *[
            blank_or_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def all_null_columns(df: DataFrame) -> list[str]:
    """Columns holding no non-null value, found in one aggregation pass.

    The result is schema-sized.  On an empty input every column qualifies.
    """
    if not df.columns:
        return []
    counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"c{i}"] == 0]


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    """Drop every column whose values are all null."""
    return df.drop(*all_null_columns(df))


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Only the numeric columns (``kind='numeric'``) or only the text columns
    (``kind='text'``), chosen from the schema."""
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    elif kind == "text":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError(f"kind must be 'numeric' or 'text', not {kind!r}")
    return df.select(*keep)
