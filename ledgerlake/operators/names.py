"""Name standardisation and dimension tables for a code and its name.

Agency code and name are the default pair; any code/description pair of the
ledger works the same way.  Everything starts from one aggregate of the
ledger by (code, raw name, fiscal year), so the ledger is scanned and
shuffled once; the later steps work on that aggregate, whose size is bounded
by the number of name spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import clean_int, money_sum, name_form
from ledgerlake.schema import AMOUNT, MONEY, YEAR
from ledgerlake.session import checkpoint_root

AGENCY = "AGENCYNBR"
NAME = "AGENCYNAME"


def name_year_totals(ledger: DataFrame, key: str = AGENCY, name: str = NAME, shared: bool = False) -> DataFrame:
    """Rows and net amount per (code, raw name, cleaned fiscal year) for rows
    with a code; columns are renamed to AGENCYNBR and AGENCYNAME.

    With ``shared`` the aggregate is checkpointed to the shared checkpoint
    folder, so jobs that derive several results from it scan the ledger once;
    its size is bounded by name spellings times years, not by the ledger.
    """
    totals = (
        ledger.where(F.col(key).isNotNull())
        .select(F.col(key).alias(AGENCY), F.col(name).alias(NAME), clean_int(YEAR).alias(YEAR), AMOUNT)
        .groupBy(AGENCY, NAME, YEAR)
        .agg(F.count(F.lit(1)).alias("row_count"), money_sum(AMOUNT).alias("total_amt"))
    )
    if shared:
        checkpoint_root(ledger.sparkSession)
        totals = totals.checkpoint()
    return totals


def standard_names(name_counts: DataFrame) -> DataFrame:
    """One row per agency code: the name form held by most rows among
    non-empty forms, ties to the smallest form by code point.

    ``name_counts`` holds (AGENCYNBR, AGENCYNAME, row_count).
    """
    forms = (
        name_counts.withColumn("_form", name_form(NAME))
        .where(F.col("_form").isNotNull() & (F.col("_form") != ""))
        .groupBy(AGENCY, "_form")
        .agg(F.sum("row_count").alias("_rows"))
    )
    # The smallest (-rows, form) is the most frequent form, ties broken by form.
    best = F.min(F.struct((-F.col("_rows")).alias("neg_rows"), F.col("_form").alias("form")))
    return forms.groupBy(AGENCY).agg(best.getField("form").alias("standard_name"))


def standardize_names(ledger: DataFrame, key: str = AGENCY, name: str = NAME) -> DataFrame:
    """Each distinct (code, raw name), null and blank names included, with
    its row count and the code's standard name (the most frequent name form,
    ties to the smallest)."""
    totals = name_year_totals(ledger, key, name, shared=True)
    pairs = totals.groupBy(AGENCY, NAME).agg(F.sum("row_count").alias("row_count"))
    named = pairs.join(standard_names(pairs), AGENCY, "left")
    return named.select(F.col(AGENCY).alias(key), F.col(NAME).alias(name), "row_count", "standard_name")


def standardize_agency_names(ledger: DataFrame) -> DataFrame:
    """Agency name spellings with each agency's standard name."""
    return standardize_names(ledger, AGENCY, NAME)


def extract_dimension(ledger: DataFrame, key: str = AGENCY, name: str = NAME) -> DataFrame:
    """One row per code: its standard name (in the name column), rows, raw
    name variants and the span of fiscal years with activity."""
    pairs = name_year_totals(ledger, key, name, shared=True).groupBy(AGENCY, NAME).agg(
        F.sum("row_count").alias("row_count"), F.min(YEAR).alias("_first"), F.max(YEAR).alias("_last")
    )
    per_agency = pairs.groupBy(AGENCY).agg(
        F.sum("row_count").alias("row_count"),
        F.count(NAME).alias("name_variants"),
        F.min("_first").alias("first_year"),
        F.max("_last").alias("last_year"),
    )
    return per_agency.join(standard_names(pairs), AGENCY, "left").select(
        F.col(AGENCY).alias(key),
        F.col("standard_name").alias(name),
        "row_count",
        "name_variants",
        "first_year",
        "last_year",
    )


def agency_dimension(ledger: DataFrame) -> DataFrame:
    """The agency table: one row per agency code."""
    return extract_dimension(ledger, AGENCY, NAME)


def spend_by_standard_agency_year(ledger: DataFrame) -> DataFrame:
    """Net per fiscal year and agency under the agency's standard name.

    All spellings of one code share one standard name, so the amounts are
    summed per (year, code) from the shared aggregate and labelled with it.
    """
    totals = name_year_totals(ledger, shared=True)
    pairs = totals.groupBy(AGENCY, NAME).agg(F.sum("row_count").alias("row_count"))
    per_year = (
        totals.where(F.col(YEAR).isNotNull())
        .groupBy(YEAR, AGENCY)
        .agg(F.sum("row_count").alias("row_count"), F.sum("total_amt").cast(MONEY).alias("total_amt"))
    )
    return per_year.join(standard_names(pairs), AGENCY, "left").select(
        YEAR, AGENCY, "standard_name", "row_count", "total_amt"
    )


def name_changes_by_year(ledger: DataFrame, key: str = AGENCY, name: str = NAME) -> DataFrame:
    """Codes whose standard name differs between fiscal years: per code, the
    number of distinct yearly standard names and the (year, name) list.

    A year's standard name is the name form held by most of that year's
    rows, ties to the smallest; spelling variants within a year therefore do
    not count as renames.  The per-code list is bounded by the years.
    """
    totals = name_year_totals(ledger, key, name).where(F.col(YEAR).isNotNull())
    forms = (
        totals.withColumn("_form", name_form(NAME))
        .where(F.col("_form").isNotNull() & (F.col("_form") != ""))
        .groupBy(AGENCY, YEAR, "_form")
        .agg(F.sum("row_count").alias("_rows"))
    )
    best = F.min(F.struct((-F.col("_rows")).alias("neg_rows"), F.col("_form").alias("form")))
    yearly = forms.groupBy(AGENCY, YEAR).agg(best.getField("form").alias("year_name"))
    per_code = yearly.groupBy(AGENCY).agg(
        F.count_distinct("year_name").alias("name_count"),
        F.array_sort(F.collect_list(F.struct(F.col(YEAR).alias("fiscal_year"), F.col("year_name").alias("name")))).alias(
            "names_by_year"
        ),
    )
    return per_code.where(F.col("name_count") > 1).select(F.col(AGENCY).alias(key), "name_count", "names_by_year")
