"""Small column expressions used across the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: blanks, tabs, newlines, carriage returns, form feeds.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_ws(c: Column | str) -> Column:
    """Trim white space of any kind at both ends, keeping inner text and case; null stays null."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_SPACE, "")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or wall-clock timestamp."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_index(c: Column | str) -> Column:
    """Months since 1970-01, an integer that orders and differences calendar months."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.year(col) - 1970) * 12 + F.month(col) - 1


def months_from(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from ``start`` to ``end``."""
    return month_index(end) - month_index(start)


def money(c: Column | str) -> Column:
    """A money amount as an exact decimal, so sums do not depend on row order."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("decimal(20,6)")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def share(num: Column, den: Column) -> Column:
    """A 0-1 share as a double."""
    return num.cast("double") / den.cast("double")
