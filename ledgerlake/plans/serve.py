"""Serving silver through Spark SQL.

Silver is exposed as an external catalog table over its folder, partitioned
by fiscal year, with partitions recovered from folder names; a view limits it
to the served years 2020-2050.  Queries on the view filter the partition
column, so only the asked year's folder is scanned (``PartitionFilters`` in
the plan).  Results are stored in a results folder and returned read back.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.clean import raw_to_silver
from ledgerlake.plans.ledger_reports import SILVER_VIEW_SQL, money_sum_sql
from ledgerlake.operators.spend import spend_by_agency_quarter
from ledgerlake.schema import SERVED_YEAR_MAX, SERVED_YEAR_MIN, SILVER_COLUMNS, YEAR
from ledgerlake.session import work_dir
from ledgerlake.sinks import silver as silver_sink
from ledgerlake.tables import LEDGER_ROWS, read_table

_NAME = re.compile(r"\A[A-Za-z_][A-Za-z0-9_]*\Z")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def register_silver(spark: SparkSession, silver_path: str, table: str) -> str:
    """Create (or re-point) external table ``table`` over the silver folder,
    recover its year partitions, and create the served view ``<table>_served``
    holding years 2020-2050 only.  Returns the view name.

    Calling it again after new year folders appear makes them visible
    without rewriting data.
    """
    _check_name(table)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in silver_sink.silver_schema().fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({YEAR}) LOCATION '{silver_path}'"
    )
    recover_partitions(spark, table)
    view = f"{table}_served"
    select = ", ".join(f"`{c}`" for c in SILVER_COLUMNS)
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {view} AS SELECT {select} FROM {table} "
        f"WHERE {YEAR} BETWEEN {SERVED_YEAR_MIN} AND {SERVED_YEAR_MAX}"
    )
    return view


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register the table's year folders as catalog partitions.

    The null-year folder is never served, and Spark cannot register it for an
    int partition column, so it is left out.
    """
    years = [y for y in silver_sink.partition_years(spark, _location(spark, table)) if y is not None]
    if years:
        specs = " ".join(f"PARTITION ({YEAR} = {int(y)})" for y in sorted(years))
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def query_silver(spark: SparkSession, sql: str, results_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Run an ad-hoc query; when ``results_path`` is given, store the result
    there (Parquet or CSV with a header) and return it read back."""
    result = spark.sql(sql)
    if results_path is None:
        return result
    return store_result(spark, result, results_path, fmt)


def store_result(spark: SparkSession, result: DataFrame, results_path: str, fmt: str = "parquet") -> DataFrame:
    """Write a query result and return it read back from storage."""
    if fmt == "csv":
        # Keep spaces, and tell nulls from empty texts by a private-use character.
        exact = {"header": True, "nullValue": "\uE000", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        result.write.mode("overwrite").options(**exact).csv(results_path)
        return spark.read.schema(result.schema).options(**exact, multiLine=True).csv(results_path)
    result.write.mode("overwrite").parquet(results_path)
    return spark.read.schema(result.schema).parquet(results_path)


def _silver_from_ledger(spark: SparkSession, tables_dir: str) -> str:
    path = work_dir(spark, "silver")
    silver_sink.write_partitioned(raw_to_silver(read_table(spark, tables_dir, LEDGER_ROWS)), path)
    return path


def _table_name() -> str:
    return f"silver_{uuid.uuid4().hex[:10]}"


def silver_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows and bytes per fiscal-year partition of silver built from
    the loaded ledger rows."""
    return silver_sink.partition_inventory(spark, _silver_from_ledger(spark, tables_dir))


def register_silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built from loaded ledger rows and served through the catalog:
    every row of years 2020-2050."""
    view = register_silver(spark, _silver_from_ledger(spark, tables_dir), _table_name())
    return spark.table(view)


def query_silver_by_year(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    """All served rows of one fiscal year, stored in a results folder."""
    view = register_silver(spark, _silver_from_ledger(spark, tables_dir), _table_name())
    return query_silver(
        spark, f"SELECT * FROM {view} WHERE {YEAR} = {int(year)}", work_dir(spark, "results"), "parquet"
    )


def serve_spend_by_agency_quarter(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Total posted amount by agency and extracted quarter for one fiscal
    year, read from that year's partition only and stored as CSV."""
    view = register_silver(spark, _silver_from_ledger(spark, tables_dir), _table_name())
    one_year = spark.table(view).where(F.col(YEAR) == int(year))
    return store_result(spark, spend_by_agency_quarter(one_year), work_dir(spark, "results"), "csv")


# DuckDB statements stating what the served queries return.

REGISTER_SILVER_TABLE_SQL = f"WITH {SILVER_VIEW_SQL} SELECT * FROM silver WHERE FISCAL_YEAR BETWEEN 2020 AND 2050"

QUERY_SILVER_BY_YEAR_SQL = f"WITH {SILVER_VIEW_SQL} SELECT * FROM silver WHERE FISCAL_YEAR = 2022"

SERVE_SPEND_BY_AGENCY_QUARTER_SQL = f"""
WITH {SILVER_VIEW_SQL}
SELECT AGENCYNBR, EXTRACTED_QUARTER, count(*) AS row_count, {money_sum_sql('POSTED_TOTAL_AMT')} AS total_amt
FROM silver WHERE FISCAL_YEAR = 2023 GROUP BY AGENCYNBR, EXTRACTED_QUARTER
"""
