from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import (
    blank_or_null,
    clean_int,
    converts_like_python_int,
    extract_quarter,
    file_year,
    money,
    money_sum,
    name_form,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_int_follows_the_year_rule(spark):
    values = ["2023", "2023.0", "2023.00", "2023.5", "abc", "", None, "99999999999", "2019", " 2024 ",
              "+7", "-3", "FY24", "2024.", "2024.0 ", "1_000", "007", "\x01 2024\x1f\x7f", "\u00a02024"]
    expected = [2023, 2023, 2023, None, None, None, None, None, 2019, 2024, 7, -3, None, None, None, None, 7, 2024, None]
    assert one_column(spark, values, clean_int) == expected


def test_extract_quarter_is_case_sensitive_and_takes_one_digit(spark):
    paths = ["file:///r/FY2024_QTR3.csv", "file:///r/fy2024_qtr3.csv", "file:///r/QTR12.csv", "file:///r/none.csv",
             "file:///QTR1/x_QTR2.csv", "file:///r/Ledger%20FY2024%20Q2.csv"]
    assert one_column(spark, paths, extract_quarter) == ["3", "", "1", "", "1", ""]


def test_file_year_reads_four_or_two_digits(spark):
    paths = ["file:///raw/p/FY2024_QTR2.csv", "file:///raw/p/general_ledger_fy2024_qtr2.csv",
             "file:///raw/p/FY24%20QTR2%20General%20Ledger.csv", "file:///raw/p/Ledger%20FY2024%20Q2.csv",
             "file:///raw/FY2020/GL_FY22_QTR1.csv", "file:///raw/p/FY202_QTR1.csv", "file:///raw/p/none.csv"]
    assert one_column(spark, paths, file_year) == [2024, 2024, 2024, 2024, 2022, None, None]


def test_blank_or_null_keeps_other_values_untrimmed(spark):
    values = ["", " ", "\t", " ", "\n\r", " a ", "a", None, " "]
    assert one_column(spark, values, blank_or_null) == [None, None, None, None, None, " a ", "a", None, None]


def test_python_int_rule(spark):
    values = [" 7 ", "+7", "1_000", "007", "9" * 25, "1.0", "A12", "5.1E5", "1__0", None, "", "-0", "_1"]
    expected = [True, True, True, True, True, False, False, False, False, False, False, True, False]
    assert one_column(spark, values, converts_like_python_int) == expected


def test_name_form_collapses_spaces_and_trailing_periods(spark):
    values = ["  OFFICE  OF X. ", "OFFICE OF X..", "Office of X", " A\tB.", "", None, "X ."]
    assert one_column(spark, values, name_form) == ["OFFICE OF X", "OFFICE OF X", "Office of X", "A B", "", None, "X "]


def test_money_rounds_the_shortest_decimal_half_up(spark):
    values = [0.125, 1.005, 2.675, -0.125, 1e-7, None, float("nan")]
    expected = [Decimal("0.13"), Decimal("1.01"), Decimal("2.68"), Decimal("-0.13"), Decimal("0.00"), None, None]
    assert one_column(spark, values, money, "double") == expected


def test_utc_month_start_ignores_the_session_time_zone(spark):
    import datetime as dt

    from ledgerlake.functions import utc_month_start

    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 0, 30),), (dt.datetime(2024, 2, 29, 23, 59),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        epoch = [r[0] for r in df.select(F.unix_seconds(utc_month_start("ts"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = dt.timezone.utc
    assert epoch == [int(dt.datetime(2024, 3, 1, tzinfo=utc).timestamp()), int(dt.datetime(2024, 2, 1, tzinfo=utc).timestamp())]


def test_quarter_in_name_reads_common_spellings(spark):
    from ledgerlake.functions import quarter_in_name

    names = ["raw/p/FY2024_QTR2.csv", "raw/p/general_ledger_fy2024_qtr3.csv", "raw/p/FY24 QTR 4 General Ledger.csv",
             "raw/p/Ledger FY2024 Q1.csv", "raw/p/FY2020_Annual_Adjustments.csv", "raw/p/QTR12.csv", "raw/p/techq1.csv",
             "raw/QTR1/FY2024.csv"]
    assert one_column(spark, names, quarter_in_name) == [2, 3, 4, 1, None, None, None, None]


def test_large_amounts_count_in_totals(spark):
    amounts = spark.createDataFrame([(2e16,), (-2e16,), (1.5,)], "amount double")
    assert str(amounts.agg(money_sum("amount")).first()[0]) == "1.50"
