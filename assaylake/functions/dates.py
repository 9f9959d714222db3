"""Parsing of the date texts found in staged tables.

Dates are stored as text in three spellings: ``M/D/YYYY``, ``M/D/YY`` (two-digit years
meaning 20YY) and ``YYYY-MM-DD``. A value is a date only when it has one of these exact
shapes, with no surrounding spaces, and names a real calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylake.functions.text import is_blank

#: Accepted shapes and the pattern each is parsed with.
DATE_SHAPES = [
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$", "M/d/yy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
]


def parse_calendar_date(c: str | Column) -> Column:
    """The date a text names, or null when it is not a valid date in an accepted shape."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for shape, pattern in DATE_SHAPES:
        parsed = F.try_to_date(c, pattern)
        expr = F.when(c.rlike(shape), parsed) if expr is None else expr.when(c.rlike(shape), parsed)
    return expr.otherwise(F.lit(None).cast("date"))


def is_checked_date_text(c: str | Column) -> Column:
    """True for a date text that should be checked: non-null and not blank."""
    return ~is_blank(c)
