"""Text cleaning expressions, all JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters treated as white space: every character Python's ``str.isspace`` accepts
#: (ASCII white space, no-break space and the other Unicode space separators).
WHITESPACE_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

#: Field values read as missing in CSV input (the NA tokens of the pandas reader).
NA_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "nan", "n/a", "null", "None", "#N/A", "<NA>"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, no-break space included."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def empty_to_null(c: str | Column) -> Column:
    """Null for an empty string, otherwise the value."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def normalize_label(c: str | Column) -> Column:
    """Trimmed and lower-cased, empty as null (tissues, buffers)."""
    return empty_to_null(F.lower(strip_ws(c)))


def normalize_trimmed(c: str | Column) -> Column:
    """Trimmed with case kept, empty as null (payloads)."""
    return empty_to_null(strip_ws(c))


def is_blank(c: str | Column) -> Column:
    """True for null or for text that is empty once white space is removed."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def normalize_sequence(c: str | Column) -> Column:
    """Amino-acid sequence with all white space removed and upper-cased; empty as null."""
    return empty_to_null(F.upper(F.translate(_col(c), WHITESPACE_CHARS, "")))


def na_to_null(c: str | Column) -> Column:
    """Null when the field equals one of :data:`NA_TOKENS` exactly, else the text."""
    c = _col(c)
    return F.when(c.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(c)
