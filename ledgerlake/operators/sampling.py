"""Inspection helpers: reproducible samples, ordered previews, distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.schema import SOURCE_FILE


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, count)`` rows drawn without replacement.

    Each row gets a pseudo-random key hashed from its content and the seed, so the
    same input and seed give the same rows on any partitioning.  The rows with the
    smallest keys are drawn, ties broken by the row itself.  A histogram of the keys
    first tells below which one they lie, so that only about ``n`` rows are sorted.
    """
    cols = [F.col(c) for c in df.columns]
    key = F.xxhash64(F.lit(seed), *cols)
    order = [key, *[c.asc_nulls_first() for c in cols]]
    return df.where(key <= _largest_key(df.select(key.alias("key")), n)).orderBy(*order).limit(n)


def _largest_key(keys: DataFrame, n: int) -> int:
    """A number below which lie at least ``n`` keys, if there are so many, and less
    than ``n`` more.  Each pass over the keys settles 16 more of its 64 bits."""
    low, high, short = -(2**63), 2**63 - 1, n
    for shift in (48, 32, 16, 0):
        within = keys.where(F.col("key").between(low, high)).groupBy(F.shiftright("key", shift).alias("part")).count()
        for part, count in sorted(map(tuple, within.collect())):
            if count >= short:
                low, high = part << shift, (part + 1 << shift) - 1
                break
            short -= count
        else:
            return high
        if count < short + n:
            return high
    return high


def preview(df: DataFrame, n: int, first: str = SOURCE_FILE, second: str = "ROWID") -> DataFrame:
    """The first ``n`` rows ordered by ``first``, then ``second`` (nulls last),
    then every other column in table order (nulls first)."""
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in (first, second)]
    order = [F.col(first).asc_nulls_first(), F.col(second).asc_nulls_last(), *rest]
    return df.orderBy(*order).limit(n)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, null included, exact text."""
    return df.select(column).distinct()
