"""Checking a delivered table against the columns and kinds of values a job relies on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as S

#: Kinds of values; a column may have any type of its kind.
NUMBER, TEXT, TIME = "number", "text", "time"
_TYPES = {NUMBER: S.NumericType, TEXT: S.StringType, TIME: (S.DateType, S.TimestampType, S.TimestampNTZType)}


class EmptyFrameError(ValueError):
    """The table has no rows."""


class UnlikeSchemaError(ValueError):
    """The table lacks columns or holds another kind of value in them."""


def schema_faults(schema: S.StructType, expected: Mapping[str, str]) -> list[str]:
    """What keeps ``schema`` from serving ``expected`` (column to kind), in its order.

    Names are compared case-sensitively; further columns are no fault.
    """
    types = {field.name: field.dataType for field in schema}
    faults = []
    for name, kind in expected.items():
        if name not in types:
            faults.append(f"no column {name}")
        elif not isinstance(types[name], _TYPES[kind]):
            faults.append(f"{name} holds {types[name].simpleString()}, not {kind}")
    return faults


def require(df: DataFrame, expected: Mapping[str, str], what: str) -> None:
    """Fail when ``df`` has no row, whatever its columns, or doesn't serve ``expected``; reads at most one row."""
    if df.isEmpty():
        raise EmptyFrameError(f"{what} has no rows")
    if faults := schema_faults(df.schema, expected):
        raise UnlikeSchemaError(f"{what}: {'; '.join(faults)}")
