"""Cleaning, profiling and spend reports over loaded ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import clean_int, extract_quarter
from ledgerlake.operators import approx, clean, coverage, graph, names, quality, sampling, spend
from ledgerlake.schema import (
    CODE_DESCRIPTION_PAIRS,
    HISTORICALLY_EMPTY_COLUMNS,
    INTEGER_CODE_COLUMNS,
    LEDGER_COLUMNS,
    PERIOD,
    SOURCE_FILE,
    YEAR,
)
from ledgerlake.tables import LEDGER_ROWS, read_table


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEDGER_ROWS)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.raw_to_silver(_ledger(spark, tables_dir))


# Cleaning -------------------------------------------------------------------


def raw_to_silver_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded ledger rows cleaned into the 25-column silver shape."""
    return _silver(spark, tables_dir)


def clean_fiscal_year_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw year and period text with its integer value and rows."""
    ledger = _ledger(spark, tables_dir)
    long = ledger.select(
        F.inline(
            F.array(
                F.struct(F.lit(YEAR).alias("column_name"), F.col(YEAR).alias("raw_value")),
                F.struct(F.lit(PERIOD).alias("column_name"), F.col(PERIOD).alias("raw_value")),
            )
        )
    )
    return (
        long.groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("column_name", "raw_value", clean_int("raw_value").alias("clean_value"), "row_count")
    )


def extract_quarter_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter digit taken from each distinct source file path."""
    files = _ledger(spark, tables_dir).select(SOURCE_FILE).distinct()
    return files.select(SOURCE_FILE, extract_quarter(SOURCE_FILE).alias("EXTRACTED_QUARTER"))


def drop_historical_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows without the 13 historically empty columns."""
    return clean.drop_columns(_ledger(spark, tables_dir))


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with blank text turned into nulls."""
    return clean.blank_to_null(_ledger(spark, tables_dir))


def drop_all_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank-cleaned ledger rows without the columns that are entirely null."""
    return clean.drop_all_null_columns(clean.blank_to_null(_ledger(spark, tables_dir)))


def select_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger projected to its numeric columns."""
    return clean.select_by_type(_ledger(spark, tables_dir), "numeric")


# Profiling ------------------------------------------------------------------


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column after blank cleanup, largest first."""
    return quality.null_counts(clean.blank_to_null(_ledger(spark, tables_dir)))


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, and per column its position, type and non-null count."""
    return quality.schema_profile(_ledger(spark, tables_dir))


def blank_value_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty and white-space-only values per text column."""
    return quality.blank_value_census(_ledger(spark, tables_dir))


def historical_null_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the 13 columns the silver build drops are still empty."""
    return quality.historical_null_column_check(_ledger(spark, tables_dir))


def non_integer_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five non-integer values of each integer code column."""
    ledger = clean.blank_to_null(_ledger(spark, tables_dir).select(*INTEGER_CODE_COLUMNS))
    return quality.non_integer_values(ledger, INTEGER_CODE_COLUMNS, 5)


def dependency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency codes carrying more than one agency name."""
    return quality.dependency_summary(_ledger(spark, tables_dir), "AGENCYNBR", "AGENCYNAME")


def dependency_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name of each conflicting agency code with its rows."""
    return quality.dependency_details(_ledger(spark, tables_dir), "AGENCYNBR", "AGENCYNAME")


def dependency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-to-one verdict for the seven code/description pairs."""
    return quality.dependency_audit(_ledger(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct agency names, null included."""
    return sampling.distinct_values(_ledger(spark, tables_dir), "AGENCYNAME")


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded more than once, per source file."""
    return quality.duplicate_row_report(_ledger(spark, tables_dir))


def rowid_reuse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source row ids used by different rows."""
    return quality.rowid_reuse_report(_ledger(spark, tables_dir))


def unserved_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the served table never shows, per file and reason."""
    return quality.unserved_rows_report(_ledger(spark, tables_dir))


def file_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts per source file and ledger column."""
    return quality.file_null_profile(_ledger(spark, tables_dir), LEDGER_COLUMNS)


def file_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation totals per source file."""
    return quality.file_control_totals(_silver(spark, tables_dir))


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible random sample of ``n`` raw ledger rows."""
    return sampling.sample_rows(_ledger(spark, tables_dir), n, seed)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw ledger rows in a fixed order."""
    return sampling.preview(_ledger(spark, tables_dir), n)


def code_description_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account codes linked through shared descriptions."""
    ledger = clean.blank_to_null(_ledger(spark, tables_dir).select("ACCOUNT", "ACCTDESCR"))
    return graph.code_description_groups(ledger, "ACCOUNT", "ACCTDESCR")


def approx_distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of the main code columns."""
    return approx.approx_distinct_codes(_ledger(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount percentiles per fiscal year."""
    return approx.approx_amount_quantiles(_silver(spark, tables_dir))


def approx_heavy_hitter_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account codes holding at least 1% of ledger rows."""
    return approx.heavy_hitters(_ledger(spark, tables_dir), "ACCOUNT", 0.01)


# Names and spend ------------------------------------------------------------


def standardize_agency_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency name spellings with each agency's standard name."""
    return names.standardize_agency_names(_ledger(spark, tables_dir))


def agency_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per agency code with its standard name and activity span."""
    return names.agency_dimension(_ledger(spark, tables_dir))


def spend_by_standard_agency_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net per fiscal year and agency under its standard name."""
    return names.spend_by_standard_agency_year(_ledger(spark, tables_dir))


def gold_spend_by_year_quarter_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted amount by fiscal year, extracted quarter and agency."""
    return spend.spend_by_year_quarter_agency(_silver(spark, tables_dir))


def spend_by_fund_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debits, credits and net by fiscal year, ledger and fund."""
    return spend.spend_by_fund_year(_silver(spark, tables_dir))


def spend_by_account_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net by fiscal year and account."""
    return spend.spend_by_account_year(_silver(spark, tables_dir))


def top_agencies_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten agencies by net amount per served fiscal year."""
    return spend.top_agencies_by_spend(_silver(spark, tables_dir), 10)


def agency_spend_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency net per year next to the prior year's."""
    return spend.agency_spend_year_over_year(_silver(spark, tables_dir))


def unusual_spending_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which an agency's spending is far from its usual level."""
    return spend.unusual_spending_periods(_silver(spark, tables_dir))


def late_posting_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows posted to a year earlier than their file's, per file."""
    return spend.late_posting_summary(_silver(spark, tables_dir))


def budget_execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget against spending per agency and year, with the period of overrun."""
    return spend.budget_execution(_silver(spark, tables_dir))


def period_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular periods without rows per agency and served year."""
    return spend.period_coverage_gaps(_silver(spark, tables_dir))


def spend_by_period_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net per year and period with the year-to-date total."""
    return spend.spend_by_period_cumulative(_silver(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profiling run over the stored raw ledger, in long form: per column
    its type, nulls after blank cleanup and whether it is entirely null; per
    code/description pair the one-to-one verdict; per integer code column its
    first non-integer values.  Columns: section, column_name, item, value."""
    ledger = _ledger(spark, tables_dir)
    cleaned = clean.blank_to_null(ledger)
    types = spark.createDataFrame(
        [("type", f.name, "data_type", f.dataType.simpleString()) for f in ledger.schema.fields],
        "section string, column_name string, item string, value string",
    )
    wide = cleaned.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(ledger.columns)],
    )
    nulls = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit("nulls").alias("section"),
                        F.lit(c).alias("column_name"),
                        F.lit("null_count").alias("item"),
                        F.col(f"n{i}").cast("string").alias("value"),
                    )
                    for i, c in enumerate(ledger.columns)
                ],
                *[
                    F.struct(
                        F.lit("all_null").alias("section"),
                        F.lit(c).alias("column_name"),
                        F.lit("dropped").alias("item"),
                        (F.col(f"n{i}") == F.col("_rows")).cast("string").alias("value"),
                    )
                    for i, c in enumerate(ledger.columns)
                ],
            )
        )
    )
    audit = quality.dependency_audit(ledger).select(
        F.lit("dependency").alias("section"),
        F.col("key_column").alias("column_name"),
        F.concat(F.col("value_column"), F.lit(":violating_keys/detail_rows/holds")).alias("item"),
        F.concat_ws("/", "violating_keys", "detail_rows", "holds").alias("value"),
    )
    codes = quality.non_integer_values(cleaned.select(*INTEGER_CODE_COLUMNS), INTEGER_CODE_COLUMNS, 5).select(
        F.lit("non_integer").alias("section"),
        "column_name",
        F.concat(F.lit("rank "), F.col("rank").cast("string")).alias("item"),
        F.col("value"),
    )
    return types.unionByName(nulls).unionByName(audit).unionByName(codes)


# DuckDB statements stating what the reports return, over the input tables
# registered as views under their names.  Tests compare each report with its
# statement.

# Unicode white space in RE2: \s covers tab, line feed, form feed, carriage
# return and space; \pZ the space separators; plus vertical tab and NEL.
_WS = r"[\s\pZ\x{0B}\x{85}]"
_EDGE = r"[\x00-\x20\x7F]"


def _blank(c: str) -> str:
    return f"regexp_full_match({c}, '{_WS}*')"


def _nulled(c: str) -> str:
    return f"CASE WHEN {_blank(c)} THEN NULL ELSE {c} END"


def _clean_int(c: str) -> str:
    stripped = f"regexp_replace({c}, '\\.0+$', '')"
    return f"TRY_CAST(regexp_extract({stripped}, '\\A{_EDGE}*([+-]?[0-9]+){_EDGE}*\\z', 1) AS INTEGER)"


def _money(c: str) -> str:
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(18,2))"


def money_sum_sql(c: str) -> str:
    """DuckDB sum of cents-rounded amounts as decimal(18,2)."""
    return f"CAST(sum({_money(c)}) AS DECIMAL(18,2))"


def name_form_sql(c: str) -> str:
    """DuckDB text of a name without spare white space and final periods."""
    trimmed = f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
    collapsed = f"regexp_replace({trimmed}, '{_WS}+', ' ', 'g')"
    return f"regexp_replace({collapsed}, '\\.+$', '')"


_SILVER_SELECT = ", ".join(
    _clean_int(c) + f" AS {c}" if c in (YEAR, PERIOD) else c
    for c in [c for c in LEDGER_COLUMNS if c not in HISTORICALLY_EMPTY_COLUMNS]
)
SILVER_VIEW_SQL = (
    f"silver AS (SELECT {_SILVER_SELECT}, source_file, "
    f"regexp_extract(source_file, 'QTR([0-9])', 1) AS EXTRACTED_QUARTER FROM ledger_rows)"
)

RAW_TO_SILVER_PROJECTION_SQL = f"WITH {SILVER_VIEW_SQL} SELECT * FROM silver"

CLEAN_FISCAL_YEAR_PERIOD_SQL = f"""
SELECT column_name, raw_value, {_clean_int('raw_value')} AS clean_value, count(*) AS row_count
FROM (SELECT 'FISCAL_YEAR' AS column_name, FISCAL_YEAR AS raw_value FROM ledger_rows
      UNION ALL SELECT 'ACCOUNTING_PERIOD', ACCOUNTING_PERIOD FROM ledger_rows) t
GROUP BY column_name, raw_value
"""

EXTRACT_QUARTER_SQL = """
SELECT DISTINCT source_file, regexp_extract(source_file, 'QTR([0-9])', 1) AS EXTRACTED_QUARTER FROM ledger_rows
"""

DROP_HISTORICAL_NULL_COLUMNS_SQL = (
    f"SELECT * EXCLUDE ({', '.join(HISTORICALLY_EMPTY_COLUMNS)}) FROM ledger_rows"
)

BLANK_TO_NULL_SQL = "SELECT " + ", ".join(
    (c if c == "POSTED_TOTAL_AMT" else f"{_nulled(c)} AS {c}") for c in LEDGER_COLUMNS + [SOURCE_FILE]
) + " FROM ledger_rows"

SELECT_NUMERIC_COLUMNS_SQL = "SELECT POSTED_TOTAL_AMT FROM ledger_rows"

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + ("" if c == "POSTED_TOTAL_AMT" else f" OR {_blank(c)}")
    + ") AS null_count FROM ledger_rows"
    for c in LEDGER_COLUMNS + [SOURCE_FILE]
) + " ORDER BY null_count DESC"

SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
    f"'{'double' if c == 'POSTED_TOTAL_AMT' else 'string'}' AS data_type, "
    f"count({c}) AS non_null_count, count(*) AS row_count FROM ledger_rows"
    for i, c in enumerate(LEDGER_COLUMNS + [SOURCE_FILE])
)

BLANK_VALUE_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = '') AS empty_count, "
    f"count(*) FILTER (WHERE {c} <> '' AND {_blank(c)}) AS whitespace_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM ledger_rows"
    for c in LEDGER_COLUMNS + [SOURCE_FILE]
    if c != "POSTED_TOTAL_AMT"
)

HISTORICAL_NULL_COLUMN_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_blank(c)}) AS non_blank_count, "
    f"min({c}) FILTER (WHERE {c} IS NOT NULL AND NOT {_blank(c)}) AS smallest_value, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_blank(c)}) = 0 AS still_empty FROM ledger_rows"
    for c in HISTORICALLY_EMPTY_COLUMNS
)

NON_INTEGER_CODES_SQL = (
    "WITH long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {_nulled(c)} AS value FROM ledger_rows" for c in INTEGER_CODE_COLUMNS)
    + f"), bad AS (SELECT DISTINCT column_name, value FROM long WHERE value IS NULL OR NOT "
    f"regexp_full_match(value, '{_WS}*[+-]?[0-9]+(_[0-9]+)*{_WS}*')), "
    "ranked AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS FIRST) AS rank FROM bad) "
    "SELECT column_name, CAST(rank AS INTEGER) AS rank, value FROM ranked WHERE rank <= 5"
)


def _summary(k: str, v: str) -> str:
    return (
        f"SELECT {k}, count(DISTINCT {v}) AS DISTINCT_{v} FROM ledger_rows WHERE {v} IS NOT NULL "
        f"GROUP BY {k} HAVING count(DISTINCT {v}) > 1"
    )


def _details(k: str, v: str) -> str:
    return (
        f"SELECT {k}, {v}, count(*) AS ROW_COUNT FROM ledger_rows WHERE {k} IN (SELECT {k} FROM ({_summary(k, v)})) "
        f"AND {v} IS NOT NULL GROUP BY {k}, {v}"
    )


DEPENDENCY_SUMMARY_SQL = _summary("AGENCYNBR", "AGENCYNAME")
DEPENDENCY_DETAILS_SQL = _details("AGENCYNBR", "AGENCYNAME") + " ORDER BY AGENCYNBR"
DEPENDENCY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS key_column, '{v}' AS value_column, s.n AS violating_keys, d.n AS detail_rows, "
    f"s.n = 0 AND d.n = 0 AS holds FROM (SELECT count(*) AS n FROM ({_summary(k, v)})) s, "
    f"(SELECT count(*) AS n FROM ({_details(k, v)})) d"
    for k, v in CODE_DESCRIPTION_PAIRS
)

DISTINCT_VALUES_SQL = "SELECT DISTINCT AGENCYNAME FROM ledger_rows"

_COPIES = "copies AS (SELECT *, count(*) AS n FROM ledger_rows GROUP BY ALL)"
DUPLICATE_ROW_REPORT_SQL = (
    f"WITH {_COPIES} SELECT source_file, count(*) AS duplicated_rows, CAST(sum(n - 1) AS BIGINT) AS extra_rows "
    "FROM copies WHERE n > 1 GROUP BY source_file"
)
ROWID_REUSE_REPORT_SQL = (
    f"WITH {_COPIES} SELECT ROWID, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows, "
    "count(DISTINCT source_file) AS file_count FROM copies WHERE ROWID IS NOT NULL GROUP BY ROWID HAVING count(*) >= 2"
)

UNSERVED_ROWS_REPORT_SQL = f"""
WITH t AS (SELECT source_file, FISCAL_YEAR AS raw, {_clean_int('FISCAL_YEAR')} AS y FROM ledger_rows),
r AS (SELECT source_file, raw, CASE WHEN y IS NULL THEN 'null_year' WHEN y < 2020 OR y > 2050 THEN 'out_of_range' END AS reason FROM t)
SELECT source_file, reason, count(*) AS row_count,
       coalesce(list_sort(list(DISTINCT raw) FILTER (WHERE raw IS NOT NULL)), []::VARCHAR[]) AS raw_values
FROM r WHERE reason IS NOT NULL GROUP BY source_file, reason
"""

FILE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL"
    + ("" if c == "POSTED_TOTAL_AMT" else f" OR {_blank(c)}")
    + ") AS null_count FROM ledger_rows GROUP BY source_file"
    for c in LEDGER_COLUMNS
)

FILE_CONTROL_TOTALS_SQL = f"""
WITH {SILVER_VIEW_SQL}
SELECT source_file, count(*) AS row_count, count(*) FILTER (WHERE POSTED_TOTAL_AMT IS NULL) AS null_amounts,
       {money_sum_sql('POSTED_TOTAL_AMT')} AS total_amt, min(FISCAL_YEAR) AS min_year, max(FISCAL_YEAR) AS max_year,
       count(DISTINCT AGENCYNBR) AS agency_count
FROM silver GROUP BY source_file
"""

PREVIEW_ROWS_SQL = (
    "SELECT * FROM ledger_rows ORDER BY source_file ASC NULLS FIRST, ROWID ASC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in LEDGER_COLUMNS if c != "ROWID")
    + " LIMIT 20"
)

_STANDARD = f"""
pairs AS (SELECT AGENCYNBR, AGENCYNAME, count(*) AS row_count FROM ledger_rows WHERE AGENCYNBR IS NOT NULL GROUP BY ALL),
forms AS (SELECT AGENCYNBR, {name_form_sql('AGENCYNAME')} AS form, row_count FROM pairs),
form_rows AS (SELECT AGENCYNBR, form, sum(row_count) AS n FROM forms WHERE form IS NOT NULL AND form <> '' GROUP BY ALL),
standard AS (SELECT AGENCYNBR, form AS standard_name FROM
  (SELECT *, row_number() OVER (PARTITION BY AGENCYNBR ORDER BY n DESC, form ASC) AS rn FROM form_rows) WHERE rn = 1)
"""

STANDARDIZE_AGENCY_NAMES_SQL = f"""
WITH {_STANDARD}
SELECT p.AGENCYNBR, p.AGENCYNAME, p.row_count, s.standard_name FROM pairs p LEFT JOIN standard s USING (AGENCYNBR)
"""

AGENCY_DIMENSION_SQL = f"""
WITH {_STANDARD},
years AS (SELECT AGENCYNBR, count(*) AS row_count, count(DISTINCT AGENCYNAME) AS name_variants,
                 min({_clean_int('FISCAL_YEAR')}) AS first_year, max({_clean_int('FISCAL_YEAR')}) AS last_year
          FROM ledger_rows WHERE AGENCYNBR IS NOT NULL GROUP BY AGENCYNBR)
SELECT y.AGENCYNBR, s.standard_name AS AGENCYNAME, y.row_count, y.name_variants, y.first_year, y.last_year
FROM years y LEFT JOIN standard s USING (AGENCYNBR)
"""

SPEND_BY_STANDARD_AGENCY_YEAR_SQL = f"""
WITH {SILVER_VIEW_SQL}, {_STANDARD},
named AS (SELECT p.AGENCYNBR, p.AGENCYNAME, s.standard_name FROM pairs p LEFT JOIN standard s USING (AGENCYNBR))
SELECT r.FISCAL_YEAR, r.AGENCYNBR, n.standard_name, count(*) AS row_count, {money_sum_sql('r.POSTED_TOTAL_AMT')} AS total_amt
FROM silver r JOIN named n ON r.AGENCYNBR = n.AGENCYNBR AND r.AGENCYNAME IS NOT DISTINCT FROM n.AGENCYNAME
WHERE r.FISCAL_YEAR IS NOT NULL AND r.AGENCYNBR IS NOT NULL
GROUP BY r.FISCAL_YEAR, r.AGENCYNBR, n.standard_name
"""

GOLD_SPEND_BY_YEAR_QUARTER_AGENCY_SQL = f"""
WITH {SILVER_VIEW_SQL}
SELECT FISCAL_YEAR, EXTRACTED_QUARTER, AGENCYNBR, count(*) AS row_count, {money_sum_sql('POSTED_TOTAL_AMT')} AS total_amt
FROM silver WHERE FISCAL_YEAR IS NOT NULL GROUP BY FISCAL_YEAR, EXTRACTED_QUARTER, AGENCYNBR
"""

SPEND_BY_FUND_YEAR_SQL = f"""
WITH {SILVER_VIEW_SQL}
SELECT FISCAL_YEAR, LEDGER, FUND_CODE, count(*) AS row_count, {money_sum_sql('POSTED_TOTAL_AMT')} AS net_amt,
       coalesce(CAST(sum({_money('POSTED_TOTAL_AMT')}) FILTER (WHERE POSTED_TOTAL_AMT > 0) AS DECIMAL(18,2)), 0.00::DECIMAL(18,2)) AS debit_amt,
       coalesce(CAST(sum({_money('POSTED_TOTAL_AMT')}) FILTER (WHERE POSTED_TOTAL_AMT < 0) AS DECIMAL(18,2)), 0.00::DECIMAL(18,2)) AS credit_amt
FROM silver WHERE FISCAL_YEAR IS NOT NULL GROUP BY FISCAL_YEAR, LEDGER, FUND_CODE
"""

BUDGET_EXECUTION_SQL = f"""
WITH {SILVER_VIEW_SQL},
amounts AS (SELECT FISCAL_YEAR, AGENCYNBR, LEDGER, ACCOUNTING_PERIOD, {_money('POSTED_TOTAL_AMT')} AS amt
            FROM silver WHERE FISCAL_YEAR IS NOT NULL AND AGENCYNBR IS NOT NULL),
years AS (SELECT FISCAL_YEAR, AGENCYNBR,
                 coalesce(sum(amt) FILTER (WHERE LEDGER = 'BUDGETS'), 0) AS budget,
                 coalesce(sum(amt) FILTER (WHERE LEDGER = 'ACTUALS'), 0) AS actual,
                 coalesce(sum(amt) FILTER (WHERE LEDGER = 'ENCUMBRANCE'), 0) AS encumbered
          FROM amounts GROUP BY FISCAL_YEAR, AGENCYNBR),
spending AS (SELECT * FROM amounts WHERE LEDGER IN ('ACTUALS', 'ENCUMBRANCE') AND ACCOUNTING_PERIOD IS NOT NULL),
periods AS (SELECT DISTINCT FISCAL_YEAR, AGENCYNBR, ACCOUNTING_PERIOD FROM spending),
to_date AS (SELECT p.FISCAL_YEAR, p.AGENCYNBR, p.ACCOUNTING_PERIOD, coalesce(sum(s.amt), 0) AS total
            FROM periods p JOIN spending s ON s.FISCAL_YEAR = p.FISCAL_YEAR AND s.AGENCYNBR = p.AGENCYNBR
             AND s.ACCOUNTING_PERIOD <= p.ACCOUNTING_PERIOD
            GROUP BY ALL)
SELECT y.FISCAL_YEAR, y.AGENCYNBR, CAST(budget AS DECIMAL(18,2)) AS budget_amt, CAST(actual AS DECIMAL(18,2)) AS actual_amt,
       CAST(encumbered AS DECIMAL(18,2)) AS encumbered_amt, CAST(budget - actual - encumbered AS DECIMAL(18,2)) AS remaining_amt,
       (SELECT min(t.ACCOUNTING_PERIOD) FROM to_date t
        WHERE t.FISCAL_YEAR = y.FISCAL_YEAR AND t.AGENCYNBR = y.AGENCYNBR AND t.total > y.budget) AS overrun_period
FROM years y
"""

SPEND_BY_ACCOUNT_YEAR_SQL = f"""
WITH {SILVER_VIEW_SQL}
SELECT FISCAL_YEAR, ACCOUNT, count(*) AS row_count, {money_sum_sql('POSTED_TOTAL_AMT')} AS total_amt
FROM silver WHERE FISCAL_YEAR IS NOT NULL GROUP BY FISCAL_YEAR, ACCOUNT
"""

TOP_AGENCIES_BY_SPEND_SQL = f"""
WITH {SILVER_VIEW_SQL},
totals AS (SELECT FISCAL_YEAR, AGENCYNBR, {money_sum_sql('POSTED_TOTAL_AMT')} AS total_amt FROM silver
           WHERE FISCAL_YEAR BETWEEN 2020 AND 2050 AND AGENCYNBR IS NOT NULL GROUP BY FISCAL_YEAR, AGENCYNBR),
ranked AS (SELECT *, row_number() OVER (PARTITION BY FISCAL_YEAR ORDER BY total_amt DESC, AGENCYNBR ASC) AS rank
           FROM totals WHERE total_amt IS NOT NULL)
SELECT FISCAL_YEAR, CAST(rank AS INTEGER) AS rank, AGENCYNBR, total_amt FROM ranked WHERE rank <= 10
"""

AGENCY_SPEND_YEAR_OVER_YEAR_SQL = f"""
WITH {SILVER_VIEW_SQL},
totals AS (SELECT AGENCYNBR, FISCAL_YEAR, {money_sum_sql('POSTED_TOTAL_AMT')} AS total_amt FROM silver
           WHERE FISCAL_YEAR IS NOT NULL AND AGENCYNBR IS NOT NULL GROUP BY AGENCYNBR, FISCAL_YEAR)
SELECT t.AGENCYNBR, t.FISCAL_YEAR, t.total_amt, p.total_amt AS prev_amt,
       CAST(t.total_amt - p.total_amt AS DECIMAL(18,2)) AS change_amt
FROM totals t LEFT JOIN totals p ON p.AGENCYNBR = t.AGENCYNBR AND p.FISCAL_YEAR = t.FISCAL_YEAR - 1
"""

LATE_POSTING_SUMMARY_SQL = f"""
WITH {SILVER_VIEW_SQL},
f AS (SELECT *, regexp_extract(regexp_extract(source_file, '[^/]*$'), '(?i)FY([0-9]+)', 1) AS d FROM silver),
y AS (SELECT *, CASE WHEN length(d) >= 4 THEN CAST(substr(d, 1, 4) AS INTEGER)
                     WHEN length(d) = 2 THEN 2000 + CAST(d AS INTEGER) END AS file_year FROM f)
SELECT source_file, file_year, count(*) AS late_rows, {money_sum_sql('POSTED_TOTAL_AMT')} AS late_amt, min(FISCAL_YEAR) AS min_late_year
FROM y WHERE FISCAL_YEAR IS NOT NULL AND FISCAL_YEAR < file_year GROUP BY source_file, file_year
"""

PERIOD_COVERAGE_GAPS_SQL = f"""
WITH {SILVER_VIEW_SQL},
present AS (SELECT AGENCYNBR, FISCAL_YEAR,
                   coalesce(list(DISTINCT ACCOUNTING_PERIOD) FILTER (WHERE ACCOUNTING_PERIOD BETWEEN 1 AND 12), []::INTEGER[]) AS p
            FROM silver WHERE AGENCYNBR IS NOT NULL AND FISCAL_YEAR BETWEEN 2020 AND 2050 GROUP BY AGENCYNBR, FISCAL_YEAR),
gaps AS (SELECT AGENCYNBR, FISCAL_YEAR, CAST(list_filter(range(1, 13), lambda x: NOT list_contains(p, CAST(x AS INTEGER))) AS INTEGER[]) AS missing_periods,
                CAST(len(p) AS INTEGER) AS period_count FROM present)
SELECT * FROM gaps WHERE len(missing_periods) > 0
"""

SPEND_BY_PERIOD_CUMULATIVE_SQL = f"""
WITH {SILVER_VIEW_SQL},
per AS (SELECT FISCAL_YEAR, ACCOUNTING_PERIOD, count(*) AS row_count, {money_sum_sql('POSTED_TOTAL_AMT')} AS period_amt
        FROM silver WHERE FISCAL_YEAR IS NOT NULL AND ACCOUNTING_PERIOD IS NOT NULL GROUP BY FISCAL_YEAR, ACCOUNTING_PERIOD)
SELECT *, CAST(sum(coalesce(period_amt, 0)) OVER (PARTITION BY FISCAL_YEAR ORDER BY ACCOUNTING_PERIOD
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS ytd_amt
FROM per
"""



def period_quarter_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose regular period lies outside the quarter their file is named for."""
    return coverage.period_quarter_mismatch(_ledger(spark, tables_dir))


PERIOD_QUARTER_MISMATCH_SQL = f"""
WITH r AS (SELECT source_file, regexp_extract(source_file, 'QTR([0-9])', 1) AS q, {_clean_int('ACCOUNTING_PERIOD')} AS p
           FROM ledger_rows),
k AS (SELECT *, NOT (p BETWEEN CAST(q AS INTEGER) * 3 - 2 AND CAST(q AS INTEGER) * 3) AS outside
      FROM r WHERE q IN ('1', '2', '3', '4') AND p BETWEEN 1 AND 12)
SELECT source_file, q AS EXTRACTED_QUARTER, count(*) AS period_rows, count(*) FILTER (WHERE outside) AS mismatched_rows,
       coalesce(list_sort(list(DISTINCT p) FILTER (WHERE outside)), []::INTEGER[]) AS mismatched_periods
FROM k GROUP BY source_file, q
"""


def agency_code_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency codes whose standard name changes between fiscal years."""
    return names.name_changes_by_year(_ledger(spark, tables_dir))

UNUSUAL_SPENDING_PERIODS_SQL = f"""
WITH {SILVER_VIEW_SQL},
totals AS (SELECT AGENCYNBR, FISCAL_YEAR, ACCOUNTING_PERIOD, {money_sum_sql('POSTED_TOTAL_AMT')} AS total_amt FROM silver
           WHERE LEDGER = 'ACTUALS' AND AGENCYNBR IS NOT NULL AND FISCAL_YEAR IS NOT NULL AND POSTED_TOTAL_AMT IS NOT NULL
             AND ACCOUNTING_PERIOD BETWEEN 1 AND 12 GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY AGENCYNBR ORDER BY total_amt) AS i, count(*) OVER (PARTITION BY AGENCYNBR) AS n FROM totals),
usual AS (SELECT AGENCYNBR, CAST(sum(total_amt) * CASE WHEN n % 2 = 0 THEN 0.500 ELSE 1.000 END AS DECIMAL(20, 3)) AS usual_amt
          FROM placed WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY AGENCYNBR, n),
apart AS (SELECT *, row_number() OVER (PARTITION BY AGENCYNBR ORDER BY abs(total_amt - usual_amt)) AS j FROM placed JOIN usual USING (AGENCYNBR)),
spread AS (SELECT AGENCYNBR, CAST(sum(abs(total_amt - usual_amt)) * CASE WHEN n % 2 = 0 THEN 0.5 ELSE 1.0 END AS DECIMAL(21, 4)) AS spread_amt
           FROM apart WHERE j IN ((n + 1) // 2, n // 2 + 1) GROUP BY AGENCYNBR, n)
SELECT AGENCYNBR, FISCAL_YEAR, ACCOUNTING_PERIOD, total_amt, usual_amt, spread_amt FROM apart JOIN spread USING (AGENCYNBR)
WHERE abs(total_amt - usual_amt) > 10 * spread_amt
"""
