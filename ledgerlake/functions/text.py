"""Blank detection and name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Empty or only Unicode white space (space, tab, no-break space, line breaks).
_BLANK = r"(?U)\A\s*\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """True for '' or white-space-only text, null for null."""
    return _c(col).rlike(_BLANK)


def not_blank(col: Column | str) -> Column:
    """True for text that is neither null nor blank."""
    c = _c(col)
    return c.isNotNull() & ~c.rlike(_BLANK)


def blank_or_null(col: Column | str) -> Column:
    """The value, or null when it is blank.  Other values keep their spaces."""
    c = _c(col)
    return F.when(~c.rlike(_BLANK), c)


def name_form(col: Column | str) -> Column:
    """Comparable form of a name: surrounding white space removed, inner runs
    of white space turned into one space, then trailing periods removed."""
    c = _c(col)
    trimmed = F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")
    collapsed = F.regexp_replace(trimmed, r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"\.+\z", "")
