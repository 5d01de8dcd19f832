"""Coverage checks: which quarterly files exist, and whether rows sit in the
quarter their file is named for.

Fiscal years run July to June; regular periods 1-12 are its months, so
fiscal quarter q holds periods 3q-2 to 3q, and period 13 holds year-end
adjustments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import clean_int, extract_quarter, file_year, quarter_in_name
from ledgerlake.schema import PERIOD, SOURCE_FILE


def quarter_file_coverage(objects: DataFrame) -> DataFrame:
    """Per package and fiscal year named in landed CSV file names: the files,
    the quarters 1-4 with a file and the quarters missing.  Quarters are read
    from file names in any common spelling (QTR2, qtr2, Q2).

    ``objects`` holds object_key 'raw/<package>/<file name>'.
    """
    named = objects.where(F.lower("object_key").endswith(".csv")).select(
        F.split("object_key", "/").getItem(1).alias("package_name"),
        file_year("object_key").alias("fiscal_year"),
        quarter_in_name("object_key").alias("_q"),
    )
    quarter = F.col("_q")
    per_year = (
        named.where(F.col("fiscal_year").isNotNull())
        .groupBy("package_name", "fiscal_year")
        .agg(F.count(F.lit(1)).alias("file_count"), F.array_sort(F.collect_set(quarter)).alias("quarters"))
    )
    missing = F.filter(F.sequence(F.lit(1), F.lit(4)), lambda q: ~F.array_contains(F.col("quarters"), q))
    return per_year.select("package_name", "fiscal_year", "file_count", "quarters", missing.alias("missing_quarters"))


def period_quarter_mismatch(ledger: DataFrame) -> DataFrame:
    """Per source file named for a quarter: its rows with a regular period
    (1-12) and those whose period lies outside that quarter, with the
    distinct outside periods."""
    quarter = extract_quarter(SOURCE_FILE)
    period = clean_int(PERIOD)
    rows = ledger.select(SOURCE_FILE, quarter.alias("_q"), period.alias("_p")).where(
        F.col("_q").isin("1", "2", "3", "4") & F.col("_p").between(1, 12)
    )
    first = F.col("_q").cast("int") * 3 - 2
    outside = ~F.col("_p").between(first, first + 2)
    per_period = rows.groupBy(SOURCE_FILE, "_q", "_p").agg(F.count(F.lit(1)).alias("_n"))
    return per_period.groupBy(SOURCE_FILE, F.col("_q").alias("EXTRACTED_QUARTER")).agg(
        F.sum("_n").alias("period_rows"),
        F.coalesce(F.sum(F.when(outside, F.col("_n"))), F.lit(0)).alias("mismatched_rows"),
        F.array_sort(F.collect_list(F.when(outside, F.col("_p")))).alias("mismatched_periods"),
    )
