"""Parsing of year, period and code text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space and control characters, allowed around a year or period.
_EDGE_SPACE = r"[\x00-\x20\x7F]*"
_PLAIN_INT = r"\A" + _EDGE_SPACE + r"([+-]?[0-9]+)" + _EDGE_SPACE + r"\z"


def clean_int(col: Column | str) -> Column:
    """Year or period text as an int.

    A trailing '.' followed by one or more zeros at the very end is removed
    ('2023.0' and '2023.00' become 2023); the rest must be a base-10 integer,
    optionally signed and surrounded by ASCII white space or control characters, that fits 32 bits.  Anything
    else (fractions, letters, empty text, overflow, null) gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, r"\.0+\z", "")
    return F.regexp_extract(stripped, _PLAIN_INT, 1).try_cast("int")


def extract_quarter(path: Column | str) -> Column:
    """The digit right after the first 'QTR' followed by a digit, as text.

    Case-sensitive and searched over the whole path; '' when there is no match.
    """
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"QTR([0-9])", 1)


def file_year(path: Column | str) -> Column:
    """Fiscal year named in the last path segment of a file URI.

    Taken at the first 'FY' (any case) followed by a digit: four digits give
    that year, exactly two digits give 2000 plus them, anything else no year.
    """
    p = F.col(path) if isinstance(path, str) else path
    digits = F.regexp_extract(F.substring_index(p, "/", -1), r"(?i)FY([0-9]+)", 1)
    return (
        F.when(F.length(digits) >= 4, F.substring(digits, 1, 4).cast("int"))
        .when(F.length(digits) == 2, F.lit(2000) + digits.cast("int"))
    )


# Python's int() accepts surrounding white space, a sign, and digits with
# single underscores between them, of any length.
_PYTHON_INT = r"(?U)\A\s*[+-]?[0-9]+(?:_[0-9]+)*\s*\z"


def converts_like_python_int(col: Column | str) -> Column:
    """True when the text converts with Python's int(); false for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(_PYTHON_INT), F.lit(False))


def utc_month(ts: Column | str) -> Column:
    """First day of the calendar month, in UTC, holding ``ts``.

    Computed from epoch micros and day numbers, so the session time zone
    does not move month boundaries.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def utc_month_start(ts: Column | str) -> Column:
    """First instant (UTC) of the calendar month, in UTC, holding ``ts``."""
    return F.timestamp_seconds(F.unix_date(utc_month(ts)).cast("bigint") * F.lit(86_400))


# A quarter named in a file name in any common spelling: QTR2, qtr2, QTR 2,
# Q2, q_2; the letters must not follow another letter.
QUARTER_IN_NAME = r"(?i)(?:^|[^a-z])q(?:tr)?[ _]?([1-4])(?:[^0-9]|$)"


def quarter_in_name(path: Column | str) -> Column:
    """Fiscal quarter (1-4) named in the last path segment, any spelling and
    case; null when none.  Unlike the silver quarter, which follows the
    strict 'QTR' rule, this reads file names as people write them."""
    p = F.col(path) if isinstance(path, str) else path
    digit = F.regexp_extract(F.substring_index(p, "/", -1), QUARTER_IN_NAME, 1)
    return F.when(digit != "", digit.cast("int"))
