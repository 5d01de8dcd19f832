"""Reports over the raw lines of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import lines as line_checks
from ledgerlake.session import work_dir
from ledgerlake.tables import EXTRACT_LINES, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXTRACT_LINES)


def file_encoding_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character encoding of each landed file, from its bytes."""
    return line_checks.file_encoding_census(_lines(spark, tables_dir))


def header_check_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's header against the 36 expected column names."""
    return line_checks.header_check_by_file(_lines(spark, tables_dir))


def quarantine_malformed(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write flagged lines' raw bytes with their key, line number and problem
    to ``quarantine_path`` and return the report read back."""
    flagged = line_checks.malformed_lines(lines)
    flagged.write.mode("overwrite").parquet(quarantine_path)
    stored = lines.sparkSession.read.parquet(quarantine_path)
    return stored.select("object_key", "line_no", "problem")


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged lines as stored in quarantine: key, line number, problem and
    the line's raw bytes, read back from the quarantine folder."""
    path = work_dir(spark, "quarantine")
    quarantine_malformed(_lines(spark, tables_dir), path)
    return spark.read.parquet(path).select("object_key", "line_no", "problem", "line")


def malformed_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that will load badly, quarantined under the work folder."""
    return quarantine_malformed(_lines(spark, tables_dir), work_dir(spark, "quarantine"))


# DuckDB statements stating what the line reports return.

FILE_ENCODING_CENSUS_SQL = """
WITH b AS (SELECT object_key, octet_length(line) AS n, regexp_extract_all(hex(line), '..') AS h FROM extract_lines),
per AS (SELECT object_key, count(*) AS line_count, CAST(sum(n) AS BIGINT) AS byte_count,
               CAST(sum(len(list_filter(h, lambda x: x >= '80'))) AS BIGINT) AS high_bytes,
               bool_or(list_has_any(h, ['81', '83', '88', '90', '98'])) AS unassigned
        FROM b GROUP BY object_key)
SELECT object_key, CASE WHEN high_bytes = 0 THEN 'ascii' WHEN unassigned THEN 'unreadable' ELSE 'windows-1250' END AS encoding,
       line_count, byte_count, high_bytes
FROM per
"""

HEADER_CHECK_BY_FILE_SQL = """
WITH h AS (SELECT object_key, string_split(regexp_replace(decode(line), '\\r?\\n$', ''), ',') AS names
           FROM extract_lines WHERE line_no = 1)
SELECT object_key, CAST(len(names) AS INTEGER) AS header_fields,
       list_transform(names, lambda n: upper(trim(n, ' ' || chr(9)))) = ['AGENCYNBR', 'AGENCYNAME', 'LEDGER',
         'FISCAL_YEAR', 'ACCOUNTING_PERIOD', 'FUND_CODE', 'FUNDDESCR', 'CLASS_FLD', 'CLASSDESCR', 'DEPTID',
         'DEPTDESCR', 'ACCOUNT', 'ACCTDESCR', 'OPERATING_UNIT', 'OPERUNITDESCR', 'PRODUCT', 'PRODUCTDESCR',
         'PROGRAM_CODE', 'PGMDESCR', 'BUDGET_REF', 'CHARTFIELD1', 'CF1DESCR', 'CHARTFIELD2', 'CF2DESCR',
         'PROJECT_ID', 'PROJDESCR', 'POSTED_TOTAL_AMT', 'ACTIVITY', 'ACTVDESCR', 'RESTYPE', 'RESDESCR', 'RCAT',
         'RCATDESCR', 'RSUBCAT', 'RSUBCATDESCR', 'ROWID'] AS matches,
       CASE WHEN list_aggregate(list_transform(names, lambda n: n = upper(n)), 'bool_and') THEN 'upper'
            WHEN list_aggregate(list_transform(names, lambda n: n = lower(n)), 'bool_and') THEN 'lower'
            ELSE 'mixed' END AS name_case
FROM h
"""
