"""Reports over all published versions of the ledger files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.operators import versions as operators
from ledgerlake.schema import LEDGER_SCHEMA
from ledgerlake.session import stored, work_dir
from ledgerlake.sources import published
from ledgerlake.tables import PORTAL_FILES, read_table


def load_published_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every published version that can be read."""
    return published.load_published(read_table(spark, tables_dir, PORTAL_FILES)).rows


def unreadable_published_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published versions that can't be read, with the reason."""
    return published.load_published(read_table(spark, tables_dir, PORTAL_FILES)).unreadable


def _over_versions(spark: SparkSession, tables_dir: str, report: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """``report`` over the readable versions, found once, and their records."""
    files = read_table(spark, tables_dir, PORTAL_FILES)
    versions = stored(published.readable_versions(files), "versions")
    return report(versions, published.published_records(files, ["version_id"]))


def restatement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amounts that each republished file changed, per agency."""
    return _over_versions(spark, tables_dir, operators.restatement_audit)


def spend_as_reported_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fiscal year's total as the files stood at every month's end."""
    return _over_versions(spark, tables_dir, operators.spend_as_reported_by_month)


def double_counted_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What files left behind by renames add to each fiscal year."""
    return _over_versions(spark, tables_dir, operators.double_counted_spend)


def write_ledger_history(files: DataFrame, path: str) -> DataFrame:
    """Write the history of all versions in ``files`` to ``path``; returns it."""
    versions = stored(published.readable_versions(files), "versions")
    history = operators.ledger_history(versions, published.published_records(files, ["version_id"]))
    history.write.mode("errorifexists").parquet(path)
    times = [T.StructField(name, T.TimestampType()) for name in ("valid_from", "valid_to")]
    schema = T.StructType([T.StructField("resource_id", T.StringType()), *LEDGER_SCHEMA.fields, *times])
    return files.sparkSession.read.schema(schema).parquet(path)


def ledger_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table of the published ledger."""
    return write_ledger_history(read_table(spark, tables_dir, PORTAL_FILES), work_dir(spark, "history"))
