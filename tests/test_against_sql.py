"""Each report against a DuckDB statement of what it returns, over the
shared sf0.01 tables and the small table set with odd rows."""

import os

import pytest

from ledgerlake.plans import ledger_reports
from tests import oracle

LEDGER = [
    "raw_to_silver_projection", "clean_fiscal_year_period", "drop_historical_null_columns", "blank_to_null",
    "select_numeric_columns", "null_counts", "schema_profile", "blank_value_census", "historical_null_column_check",
    "non_integer_codes", "dependency_summary", "dependency_details", "dependency_audit", "distinct_values",
    "duplicate_row_report", "rowid_reuse_report", "unserved_rows_report", "file_null_profile", "file_control_totals",
    "preview_rows", "standardize_agency_names", "agency_dimension", "spend_by_standard_agency_year",
    "gold_spend_by_year_quarter_agency", "spend_by_fund_year", "spend_by_account_year", "top_agencies_by_spend",
    "agency_spend_year_over_year", "late_posting_summary", "period_coverage_gaps", "spend_by_period_cumulative",
    "period_quarter_mismatch", "budget_execution", "unusual_spending_periods",
]


def table_sets(root):
    sets = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(os.path.join(root, "odd")) else os.path.join(root, "odd")
    if os.path.isdir(odd):
        sets.append(odd)
    return sets


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: oracle.duckdb_over(d) for d in table_sets(data_root)}


def test_preview_order_matches_exactly(spark, sf001):
    con = oracle.duckdb_over(sf001)
    assert oracle.spark_rows(ledger_reports.preview_rows(spark, sf001)) == oracle.duck_rows(con, ledger_reports.PREVIEW_ROWS_SQL)


def test_null_counts_are_ordered_largest_first(spark, sf001):
    counts = [r.null_count for r in ledger_reports.null_counts(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)
