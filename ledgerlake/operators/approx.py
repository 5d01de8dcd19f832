"""One-pass approximate statistics for large ledgers.

Each function is a single aggregation whose partial states are small,
mergeable sketches (HyperLogLog++, Greenwald-Khanna) or per-key counts, so map
tasks pre-aggregate and a hot key never reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.reshape import rows_from_structs
from ledgerlake.schema import AMOUNT, YEAR

CODE_COLUMNS = ["AGENCYNBR", "FUND_CODE", "DEPTID", "ACCOUNT", "ROWID", "source_file"]


def approx_distinct_codes(df: DataFrame, columns: Sequence[str] = CODE_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values (HyperLogLog++, relative standard
    deviation ``rsd``) and exact nulls per column, all columns in one pass.

    Rows are unpivoted to (column, value) first and grouped by column, so one
    sketch expression serves every column; six sketches side by side in one
    aggregate would make an aggregation buffer of thousands of fields.
    """
    long = rows_from_structs(
        df, [], [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return long.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"),
        F.count_if(F.col("value").isNull()).alias("exact_nulls"),
    )


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per fiscal year.

    ``percentile_approx`` keeps a bounded sketch per year and task; with the
    default accuracy the rank error is about 0.01% of the year's rows.
    """
    q = F.percentile_approx(AMOUNT, [0.5, 0.9, 0.99], accuracy)
    per_year = (
        silver.where(F.col(YEAR).isNotNull() & F.col(AMOUNT).isNotNull())
        .groupBy(YEAR)
        .agg(F.count(F.lit(1)).alias("amount_count"), q.alias("_q"))
    )
    return per_year.select(
        YEAR,
        "amount_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values of ``column`` (null left out) holding at least ``share`` of all
    rows, with their row counts.

    Per-value counts are combined map-side, so only one partial count per
    value and task is shuffled; the total row count is a scalar subquery that
    reads no column.  Counts are exact, which is within any allowed error.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col(column).isNotNull() & (F.col("_rows") >= F.lit(share) * total)).select(
        column, F.col("_rows").cast("double").alias("approx_rows")
    )
