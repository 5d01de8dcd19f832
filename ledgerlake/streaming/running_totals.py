"""Running row count and net amount per agency as ledger rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.operators.spend import running_totals_by_agency
from ledgerlake.schema import LEDGER_SCHEMA, SOURCE_FILE
from ledgerlake.streaming.changelog import changelog_writer, limit_files, read_current, run_available

LOADED_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType(), True)])


def agency_running_totals(rows: DataFrame) -> DataFrame:
    """Streaming aggregate: one updated row per agency touched by a batch."""
    return running_totals_by_agency(rows)


def run_agency_running_totals(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Process every ledger-row file under ``source_dir`` not yet seen by the
    checkpoint, then return the current totals."""
    rows = limit_files(spark.readStream.schema(LOADED_SCHEMA), files_per_batch).parquet(source_dir)
    writer = agency_running_totals(rows).writeStream.outputMode("update").foreachBatch(changelog_writer(sink_dir))
    run_available(writer, checkpoint, state_partitions)
    return read_current(spark, sink_dir, ["AGENCYNBR"])
