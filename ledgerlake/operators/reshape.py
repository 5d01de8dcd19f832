"""Small reshaping helpers built from built-in functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_from_structs(df: DataFrame, keep: Sequence[str], rows: Sequence[Column]) -> DataFrame:
    """Turn each input row into one output row per struct in ``rows``.

    Used to unpivot wide per-column aggregates into one row per column without
    another pass over the data.
    """
    return df.select(*keep, F.inline(F.array(*rows)))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    spread: int = 64,
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered from 1.

    Two stages so that one huge group never has to be sorted in one task:
    rows are first ranked within ``spread`` hash buckets of the group and cut
    to ``n`` per bucket, then the at most ``n * spread`` survivors per group are
    ranked again.  ``order`` must be a total order for a fixed result.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    cut = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        cut.withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= n)
        .drop("_bucket", "_r")
    )
