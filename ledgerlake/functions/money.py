"""Money arithmetic.

Amounts are stored as double.  Each amount is taken at its shortest decimal
form and rounded half up to cents (Spark's double-to-decimal cast does exactly
that), then summed as a decimal, so totals are exact and independent of the
order in which partitions are combined.  Single amounts are kept wider than
totals, so a large amount never turns into a null: it either adds up with others
to a total that fits, or the query fails with an overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schema import MONEY

_AMOUNT = "decimal(38,2)"


def money(col: Column | str) -> Column:
    """Amount rounded half up to cents; null for null, NaN or infinities."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(_AMOUNT)


def money_sum(col: Column | str) -> Column:
    """Sum of rounded amounts, nulls ignored, null when all are null."""
    return F.sum(money(col)).cast(MONEY)
