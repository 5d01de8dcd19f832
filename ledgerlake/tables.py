"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_ROWS = "ledger_rows"
EXTRACT_LINES = "extract_lines"
PORTAL_LISTINGS = "portal_listings"
INGEST_STATE = "ingest_state"
RAW_OBJECTS = "raw_objects"
PORTAL_FILES = "portal_files"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
