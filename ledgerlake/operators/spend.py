"""Spend analytics over silver rows (the gold layer).

All totals use :func:`ledgerlake.functions.money_sum`: cents-rounded amounts
summed as decimals.  Grouping keys are low-cardinality codes, so partial
aggregation shrinks every map task's output before the shuffle, and a hot
agency costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import file_year, money, money_sum
from ledgerlake.operators.reshape import top_n_per_group
from ledgerlake.schema import AMOUNT, MONEY, PERIOD, QUARTER, SERVED_YEAR_MAX, SERVED_YEAR_MIN, SOURCE_FILE, YEAR


def _with_year(silver: DataFrame) -> DataFrame:
    return silver.where(F.col(YEAR).isNotNull())


def gold_spend(silver: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Rows and total posted amount per combination of ``dims`` present, over
    silver rows with a fiscal year; nulls form their own groups."""
    return _with_year(silver).groupBy(*dims).agg(
        F.count(F.lit(1)).alias("row_count"), money_sum(AMOUNT).alias("total_amt")
    )


def spend_by_year_quarter_agency(silver: DataFrame) -> DataFrame:
    """Rows and total by fiscal year, extracted quarter and agency."""
    return gold_spend(silver, [YEAR, QUARTER, "AGENCYNBR"])


def spend_by_fund_year(silver: DataFrame) -> DataFrame:
    """Debits, credits and net by fiscal year, ledger and fund."""
    amt = F.col(AMOUNT)
    zero = F.lit(0).cast(MONEY)
    return _with_year(silver).groupBy(YEAR, "LEDGER", "FUND_CODE").agg(
        F.count(F.lit(1)).alias("row_count"),
        money_sum(amt).alias("net_amt"),
        F.coalesce(money_sum(F.when(amt > 0, amt)), zero).alias("debit_amt"),
        F.coalesce(money_sum(F.when(amt < 0, amt)), zero).alias("credit_amt"),
    )


def spend_by_account_year(silver: DataFrame) -> DataFrame:
    """Rows and net by fiscal year and account code."""
    return gold_spend(silver, [YEAR, "ACCOUNT"])


def served(silver: DataFrame) -> DataFrame:
    """Rows of the fiscal years the served table exposes."""
    return silver.where(F.col(YEAR).between(SERVED_YEAR_MIN, SERVED_YEAR_MAX))


def top_agencies_by_spend(silver: DataFrame, n: int = 10) -> DataFrame:
    """Per served fiscal year, the ``n`` agencies with the largest net amount,
    ties by agency code."""
    totals = (
        served(silver)
        .where(F.col("AGENCYNBR").isNotNull())
        .groupBy(YEAR, "AGENCYNBR")
        .agg(money_sum(AMOUNT).alias("total_amt"))
        .where(F.col("total_amt").isNotNull())
    )
    ranked = top_n_per_group(totals, [YEAR], [F.desc("total_amt"), F.asc("AGENCYNBR")], n)
    return ranked.select(YEAR, F.col("rank").cast("int").alias("rank"), "AGENCYNBR", "total_amt")


def agency_spend_year_over_year(silver: DataFrame) -> DataFrame:
    """Each agency's net per fiscal year next to the prior year's."""
    totals = (
        _with_year(silver)
        .where(F.col("AGENCYNBR").isNotNull())
        .groupBy("AGENCYNBR", YEAR)
        .agg(money_sum(AMOUNT).alias("total_amt"))
    )
    prior = totals.select(
        "AGENCYNBR", (F.col(YEAR) + 1).alias(YEAR), F.col("total_amt").alias("prev_amt")
    )
    return totals.join(prior, ["AGENCYNBR", YEAR], "left").select(
        "AGENCYNBR",
        YEAR,
        "total_amt",
        "prev_amt",
        (F.col("total_amt") - F.col("prev_amt")).cast(MONEY).alias("change_amt"),
    )


def late_posting_summary(silver: DataFrame) -> DataFrame:
    """Per file, rows posted to a fiscal year earlier than the file's own."""
    fy = file_year(SOURCE_FILE)
    late = silver.select(SOURCE_FILE, YEAR, AMOUNT, fy.alias("file_year")).where(
        F.col(YEAR).isNotNull() & (F.col(YEAR) < F.col("file_year"))
    )
    return late.groupBy(SOURCE_FILE, "file_year").agg(
        F.count(F.lit(1)).alias("late_rows"),
        money_sum(AMOUNT).alias("late_amt"),
        F.min(YEAR).alias("min_late_year"),
    )


def period_coverage_gaps(silver: DataFrame) -> DataFrame:
    """For each agency and served fiscal year with activity, the regular
    periods 1-12 with no rows."""
    present = (
        served(silver)
        .where(F.col("AGENCYNBR").isNotNull())
        .groupBy("AGENCYNBR", YEAR)
        .agg(F.collect_set(F.when(F.col(PERIOD).between(1, 12), F.col(PERIOD))).alias("_present"))
    )
    missing = F.filter(F.sequence(F.lit(1), F.lit(12)), lambda p: ~F.array_contains(F.col("_present"), p))
    return (
        present.select(
            "AGENCYNBR", YEAR, missing.alias("missing_periods"), F.size("_present").alias("period_count")
        ).where(F.size("missing_periods") > 0)
    )


def spend_by_period_cumulative(silver: DataFrame) -> DataFrame:
    """Net per fiscal year and period with the running year-to-date total."""
    per_period = (
        silver.where(F.col(YEAR).isNotNull() & F.col(PERIOD).isNotNull())
        .groupBy(YEAR, PERIOD)
        .agg(F.count(F.lit(1)).alias("row_count"), money_sum(AMOUNT).alias("period_amt"))
    )
    to_date = Window.partitionBy(YEAR).orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_period.withColumn(
        "ytd_amt", F.sum(F.coalesce("period_amt", F.lit(0).cast(MONEY))).over(to_date).cast(MONEY)
    )


def spend_by_agency_quarter(silver: DataFrame) -> DataFrame:
    """Rows and total by agency and extracted quarter."""
    return silver.groupBy("AGENCYNBR", QUARTER).agg(
        F.count(F.lit(1)).alias("row_count"), money_sum(AMOUNT).alias("total_amt")
    )


def running_totals_by_agency(rows: DataFrame) -> DataFrame:
    """Row count and net amount per agency, null its own group."""
    return rows.groupBy("AGENCYNBR").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(money(AMOUNT)).cast(MONEY).alias("total_amt")
    )


def budget_execution(silver: DataFrame) -> DataFrame:
    """Budget, actual and committed amounts per fiscal year and agency, what
    remains, and the first period by whose end more than the year's budget was
    spent or committed (null if none).  Rows without a period count in the
    amounts only.  One row per year, agency and period is left after the first
    aggregation, so the running totals are small."""
    amount = money(AMOUNT)
    spent = F.col("LEDGER").isin("ACTUALS", "ENCUMBRANCE")
    rows = _with_year(silver).where(F.col("AGENCYNBR").isNotNull())
    by_period = rows.groupBy(YEAR, "AGENCYNBR", PERIOD).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("LEDGER") == ledger, amount)), F.lit(0)).alias(name)
            for ledger, name in (("BUDGETS", "budget"), ("ACTUALS", "actual"), ("ENCUMBRANCE", "encumbered"))
        ],
        F.coalesce(F.max(spent), F.lit(False)).alias("has_spending"),
    )
    year = Window.partitionBy(YEAR, "AGENCYNBR")
    in_period = F.when(F.col(PERIOD).isNotNull(), F.col("actual") + F.col("encumbered"))
    running = by_period.withColumn("to_date", F.sum(in_period).over(year.orderBy(PERIOD))).withColumn(
        "year_budget", F.sum("budget").over(year)
    )
    over = F.col("has_spending") & (F.col("to_date") > F.col("year_budget"))
    totals = running.groupBy(YEAR, "AGENCYNBR").agg(
        *[F.sum(name).cast(MONEY).alias(f"{name}_amt") for name in ("budget", "actual", "encumbered")],
        F.min(F.when(over, F.col(PERIOD))).alias("overrun_period"),
    )
    remaining = (F.col("budget_amt") - F.col("actual_amt") - F.col("encumbered_amt")).cast(MONEY)
    return totals.select(YEAR, "AGENCYNBR", "budget_amt", "actual_amt", "encumbered_amt", remaining.alias("remaining_amt"), "overrun_period")


def _median(values: Column, scale: str) -> Column:
    """The exact median of an array of decimals."""
    ordered, size = F.array_sort(values), F.size(values)
    middle = lambda i: F.element_at(ordered, F.floor(i).cast("int"))
    return ((middle((size + 1) / 2) + middle(size / 2 + 1)) / 2).cast(scale)


def unusual_spending_periods(silver: DataFrame, times: int = 10) -> DataFrame:
    """Regular periods whose total differs from the median of the agency's totals
    by more than ``times`` the median of such differences.

    An agency has one total for each year and period, so its totals fit one row.
    """
    actual = _with_year(silver).where((F.col("LEDGER") == "ACTUALS") & F.col("AGENCYNBR").isNotNull() & F.col(PERIOD).between(1, 12))
    totals = actual.where(money(AMOUNT).isNotNull()).groupBy("AGENCYNBR", YEAR, PERIOD).agg(money_sum(AMOUNT).alias("total_amt"))
    agencies = totals.groupBy("AGENCYNBR").agg(F.collect_list(F.struct(YEAR, PERIOD, "total_amt")).alias("periods"))
    usual = agencies.withColumn("usual_amt", _median(F.col("periods.total_amt"), "decimal(20,3)"))
    apart = F.transform("periods.total_amt", lambda total: F.abs(total - F.col("usual_amt")))
    periods = usual.select("AGENCYNBR", "usual_amt", _median(apart, "decimal(21,4)").alias("spread_amt"), F.inline("periods"))
    unusual = periods.where(F.abs(F.col("total_amt") - F.col("usual_amt")) > F.col("spread_amt") * times)
    return unusual.select("AGENCYNBR", YEAR, PERIOD, "total_amt", "usual_amt", "spread_amt")
