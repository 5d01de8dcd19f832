"""Silver split into code tables and a fact table, and reports that need them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.operators import codes
from ledgerlake.operators.clean import raw_to_silver
from ledgerlake.plans.ledger_reports import SILVER_VIEW_SQL, money_sum_sql, name_form_sql
from ledgerlake.schema import SILVER_COLUMNS
from ledgerlake.session import stored, work_dir
from ledgerlake.sinks.silver import silver_schema, write_partitioned
from ledgerlake.tables import LEDGER_ROWS, read_table

DESCRIPTIONS = [description for _, description in codes.PAIRS]


def write_star_schema(silver: DataFrame, root: str) -> None:
    """Write ``<root>/<code column>`` for each of the five code tables, and
    ``<root>/facts`` by fiscal year: all rows, without the descriptions."""
    for code, table in codes.code_tables(stored(codes.description_counts(silver), "descriptions")).items():
        table.write.mode("overwrite").parquet(f"{root}/{code}")
    write_partitioned(silver.drop(*DESCRIPTIONS), f"{root}/facts")


def read_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """All rows with the standard description of each of their codes."""
    fields = T.StructType([f for f in silver_schema() if f.name not in DESCRIPTIONS])
    tables = {code: spark.read.schema(f"{code} string, {name} string").parquet(f"{root}/{code}") for code, name in codes.PAIRS}
    return codes.with_descriptions(spark.read.schema(fields).parquet(f"{root}/facts"), tables).select(*SILVER_COLUMNS)


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger served from its fact table and code tables."""
    root = work_dir(spark, "star")
    write_star_schema(raw_to_silver(read_table(spark, tables_dir, LEDGER_ROWS)), root)
    return read_star_schema(spark, root)


def spending_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly spending by agency, department and account with subtotals."""
    return codes.spending_statement(raw_to_silver(read_table(spark, tables_dir, LEDGER_ROWS)))


def fill_missing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with missing codes taken from their descriptions."""
    return codes.fill_missing_codes(raw_to_silver(read_table(spark, tables_dir, LEDGER_ROWS)))


# DuckDB statements stating what these jobs return.


def _standard(code: str, name: str) -> str:
    return f"""(SELECT {code} AS code, form AS description FROM (
        SELECT {code}, {name_form_sql(name)} AS form, row_number() OVER (PARTITION BY {code} ORDER BY count(*) DESC, {name_form_sql(name)}) AS place
        FROM silver WHERE {code} IS NOT NULL AND {name_form_sql(name)} != '' GROUP BY 1, 2) WHERE place = 1)"""


_COLUMNS = ", ".join(f"{dict((d, c) for c, d in codes.PAIRS)[c]}_names.description AS {c}" if c in DESCRIPTIONS else f"s.{c}" for c in SILVER_COLUMNS)

BUILD_STAR_SCHEMA_SQL = f"WITH {SILVER_VIEW_SQL} SELECT {_COLUMNS} FROM silver s " + " ".join(
    f"LEFT JOIN {_standard(code, name)} {code}_names ON {code}_names.code = s.{code}" for code, name in codes.PAIRS
)

_LEVELS = [("year", []), ("agency", ["AGENCYNBR"]), ("department", ["AGENCYNBR", "DEPTID"]), ("account", ["AGENCYNBR", "DEPTID", "ACCOUNT"])]


def _level(level: str, columns: list[str]) -> str:
    shown = ", ".join(c if c in columns else f"NULL AS {c}" for c in ("AGENCYNBR", "DEPTID", "ACCOUNT"))
    grouped = f"""SELECT FISCAL_YEAR, '{level}' AS level, {shown}, count(*) AS row_count,
        {money_sum_sql('POSTED_TOTAL_AMT')} AS total_amt
        FROM silver WHERE FISCAL_YEAR BETWEEN 2020 AND 2050 AND LEDGER = 'ACTUALS' GROUP BY {', '.join(['FISCAL_YEAR', *columns])}"""
    if not columns:
        return f"SELECT FISCAL_YEAR, level, AGENCYNBR, DEPTID, ACCOUNT, NULL AS description, row_count, total_amt FROM ({grouped})"
    names = _standard(columns[-1], dict(codes.PAIRS)[columns[-1]])
    return f"SELECT FISCAL_YEAR, level, AGENCYNBR, DEPTID, ACCOUNT, description, row_count, total_amt FROM ({grouped}) g LEFT JOIN {names} n ON n.code = g.{columns[-1]}"


SPENDING_STATEMENT_SQL = f"WITH {SILVER_VIEW_SQL} " + " UNION ALL ".join(_level(*level) for level in _LEVELS)
