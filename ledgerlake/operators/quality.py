"""Data-quality profiling of the raw ledger.

Each report is one aggregation pass over the ledger; per-column results are
computed side by side in one ``agg`` and unpivoted afterwards, so the scan is
shared and partial aggregation runs before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import clean_int, converts_like_python_int, is_blank, money_sum, not_blank
from ledgerlake.operators.clean import blank_to_null
from ledgerlake.operators.reshape import rows_from_structs, top_n_per_group
from ledgerlake.schema import (
    AMOUNT,
    CODE_DESCRIPTION_PAIRS,
    HISTORICALLY_EMPTY_COLUMNS,
    INTEGER_CODE_COLUMNS,
    LEDGER_COLUMNS,
    SERVED_YEAR_MAX,
    SERVED_YEAR_MIN,
    SOURCE_FILE,
    YEAR,
)


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, largest first."""
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)]
    return rows_from_structs(wide, [], rows).orderBy(F.desc("null_count"), "column_name")


def schema_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column, its position, type and non-null count."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f.name)).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("non_null_count"),
            F.col("rows").alias("row_count"),
        )
        for i, f in enumerate(fields)
    ]
    return rows_from_structs(wide, [], rows)


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def blank_value_census(df: DataFrame) -> DataFrame:
    """Per text column: values equal to '', non-empty white-space-only values,
    and nulls as stored."""
    cols = _string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        col = F.col(c)
        aggs += [
            F.count_if(col == "").alias(f"e{i}"),
            F.count_if((col != "") & is_blank(col)).alias(f"w{i}"),
            F.count_if(col.isNull()).alias(f"n{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"e{i}").alias("empty_count"),
            F.col(f"w{i}").alias("whitespace_count"),
            F.col(f"n{i}").alias("null_count"),
        )
        for i, c in enumerate(cols)
    ]
    return rows_from_structs(wide, [], rows)


def historical_null_column_check(df: DataFrame, columns: Sequence[str] = HISTORICALLY_EMPTY_COLUMNS) -> DataFrame:
    """For each column the silver build drops: how many values would be lost,
    the smallest of them, and whether the column is still empty."""
    aggs = []
    for i, c in enumerate(columns):
        keep = not_blank(c)
        aggs += [F.count_if(keep).alias(f"k{i}"), F.min(F.when(keep, F.col(c))).alias(f"m{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"k{i}").alias("non_blank_count"),
            F.col(f"m{i}").alias("smallest_value"),
            (F.col(f"k{i}") == 0).alias("still_empty"),
        )
        for i, c in enumerate(columns)
    ]
    return rows_from_structs(wide, [], rows)


def non_integer_values(df: DataFrame, columns: Sequence[str] = INTEGER_CODE_COLUMNS, n: int = 5) -> DataFrame:
    """Per column, the first ``n`` distinct values Python's int() rejects,
    sorted by code point with null first."""
    long = rows_from_structs(
        df,
        [],
        [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns],
    )
    bad = long.where(~converts_like_python_int("value")).distinct()
    ranked = top_n_per_group(bad, ["column_name"], [F.asc_nulls_first("value")], n)
    return ranked.select("column_name", F.col("rank").cast("int").alias("rank"), "value")


def _pair_value_counts(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows per (pair, key, value) over non-null values, all pairs in one pass."""
    structs = [
        F.struct(F.lit(i).alias("pair"), F.col(k).cast("string").alias("key"), F.col(v).cast("string").alias("value"))
        for i, (k, v) in enumerate(pairs)
    ]
    long = rows_from_structs(df, [], structs).where(F.col("value").isNotNull())
    return long.groupBy("pair", "key", "value").agg(F.count(F.lit(1)).alias("rows"))


def dependency_summary(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys (null being one key) with more than one distinct non-null value.

    Values compare as exact text; only key-to-value is tested."""
    distinct_pairs = df.where(F.col(value).isNotNull()).select(key, value).distinct()
    name = f"DISTINCT_{value}"
    return (
        distinct_pairs.groupBy(key)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def dependency_details(df: DataFrame, key: str, value: str) -> DataFrame:
    """Each conflicting non-null key with every value it carries and the rows
    using each, ordered by key.  A null key never appears here.

    Pair counts are aggregated first; keys with more than one value come from
    a second, per-key aggregate joined back, so a key with very many values is
    a skewed join partition that adaptive execution can split, not one
    window partition held by one task.
    """
    pairs = (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("ROW_COUNT"))
    )
    conflicting = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_values")).where(F.col("_values") > 1)
    return pairs.join(conflicting.select(key), key, "left_semi").orderBy(key, value)


def validate_pairs(pairs: Sequence[Sequence[str]], columns: Sequence[str] | None = None) -> list[tuple[str, str]]:
    """Pairs as (key, value) tuples; raises before any scan when a pair does
    not name exactly two columns (or names a column the table lacks)."""
    checked = []
    for p in pairs:
        if isinstance(p, str) or len(p) != 2 or not all(isinstance(c, str) and c for c in p):
            raise ValueError(f"a pair must name exactly two columns: {p!r}")
        if columns is not None:
            missing = [c for c in p if c not in columns]
            if missing:
                raise ValueError(f"unknown column(s) {missing} in pair {p!r}")
        checked.append((p[0], p[1]))
    return checked


def dependency_audit(df: DataFrame, pairs: Sequence[Sequence[str]] = CODE_DESCRIPTION_PAIRS) -> DataFrame:
    """Verdict per code/description pair, all pairs in one grouped pass.

    violating_keys counts keys (a null key included) with more than one
    distinct value; detail_rows counts the (non-null key, value) rows of those
    keys; the pair holds when both are zero.
    """
    checked = validate_pairs(pairs, df.columns)
    spark = df.sparkSession
    per_key = (
        _pair_value_counts(df, checked)
        .groupBy("pair", "key")
        .agg(F.count(F.lit(1)).alias("values"))
    )
    per_pair = per_key.groupBy("pair").agg(
        F.count_if(F.col("values") > 1).alias("violating_keys"),
        F.coalesce(F.sum(F.when((F.col("values") > 1) & F.col("key").isNotNull(), F.col("values"))), F.lit(0)).alias("detail_rows"),
    )
    names = spark.createDataFrame(
        [(i, k, v) for i, (k, v) in enumerate(checked)], "pair int, key_column string, value_column string"
    )
    return (
        names.join(per_pair, "pair", "left")
        .select(
            "key_column",
            "value_column",
            F.coalesce("violating_keys", F.lit(0)).cast("long").alias("violating_keys"),
            F.coalesce("detail_rows", F.lit(0)).cast("long").alias("detail_rows"),
        )
        .withColumn("holds", (F.col("violating_keys") == 0) & (F.col("detail_rows") == 0))
    )


def duplicate_row_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per source file: distinct rows occurring at least twice and the
    occurrences beyond the first.  Rows compare on all columns, null equal to
    null."""
    cols = list(columns or df.columns)
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return copies.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("duplicated_rows"),
        F.sum(F.col("_n") - 1).alias("extra_rows"),
    )


def rowid_reuse_report(df: DataFrame) -> DataFrame:
    """Non-null ROWIDs held by at least two distinct rows."""
    distinct_rows = df.where(F.col("ROWID").isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("ROWID")
        .agg(
            F.sum("_n").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct(SOURCE_FILE).alias("file_count"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


def file_null_profile(df: DataFrame, columns: Sequence[str] = LEDGER_COLUMNS) -> DataFrame:
    """Per source file and column: the file's rows and those where the column
    is null (after blank cleanup)."""
    cleaned = blank_to_null(df)
    wide = cleaned.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(columns)
    ]
    return rows_from_structs(wide, [SOURCE_FILE], rows)


def file_control_totals(silver: DataFrame) -> DataFrame:
    """Reconciliation totals per source file of silver rows."""
    return silver.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(AMOUNT).isNull()).alias("null_amounts"),
        money_sum(AMOUNT).alias("total_amt"),
        F.min(YEAR).alias("min_year"),
        F.max(YEAR).alias("max_year"),
        F.count_distinct("AGENCYNBR").alias("agency_count"),
    )


def unserved_rows_report(df: DataFrame) -> DataFrame:
    """Silver rows the served table never shows, per file and reason, with the
    raw year texts that caused them."""
    year = clean_int(YEAR)
    reason = (
        F.when(year.isNull(), F.lit("null_year"))
        .when((year < SERVED_YEAR_MIN) | (year > SERVED_YEAR_MAX), F.lit("out_of_range"))
    )
    tagged = df.select(SOURCE_FILE, F.col(YEAR).alias("raw_year"), reason.alias("reason")).where(F.col("reason").isNotNull())
    # Distinct raw texts first, so the per-group set holds each text once.
    per_text = tagged.groupBy(SOURCE_FILE, "reason", "raw_year").agg(F.count(F.lit(1)).alias("_n"))
    return per_text.groupBy(SOURCE_FILE, "reason").agg(
        F.sum("_n").alias("row_count"),
        F.array_sort(F.collect_list("raw_year")).alias("raw_values"),
    )

