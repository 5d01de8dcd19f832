"""Streaming silver build: each landed file is read once and its rows are
appended to the fiscal-year-partitioned table.

The file source records every file it has read in the checkpoint, and the
Parquet sink commits each batch's files in its own log, so a restart
resumes after the last committed batch with nothing lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.clean import raw_to_silver, with_source_file
from ledgerlake.schema import LEDGER_SCHEMA, YEAR
from ledgerlake.sinks.silver import read_silver
from ledgerlake.sources.ledger_csv import CSV_OPTIONS
from ledgerlake.streaming.changelog import limit_files, run_available


def silver_stream(spark: SparkSession, raw_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Silver rows of CSV files arriving under ``raw_dir/<package>/``."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "recursiveFileLookup"}
    reader = limit_files(spark.readStream.schema(LEDGER_SCHEMA).options(**options), files_per_batch)
    records = reader.csv(f"{raw_dir.rstrip('/')}/*/*")
    return raw_to_silver(with_source_file(records))


def run_silver_stream(spark: SparkSession, raw_dir: str, silver_path: str, checkpoint: str) -> DataFrame:
    """Append every not-yet-read file's rows to silver; returns silver."""
    writer = silver_stream(spark, raw_dir).writeStream.format("parquet").partitionBy(YEAR).option("path", silver_path)
    run_available(writer, checkpoint)
    return read_silver(spark, silver_path)
