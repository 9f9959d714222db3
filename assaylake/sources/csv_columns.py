"""CSV files of any column layout: names from the headers, types from all values together.

Works on the parsed lines of :mod:`assaylake.sources.binding_csv`. A column is a name: fields
under equal names belong together whatever their file and place. It holds numbers when every
value under that name is one, so a single text anywhere makes the column text everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import na_to_null

NUMBER, TEXT = "number", "text"

_NUMBER = r"(?i)^ *[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity) *$"
#: Columns that every staged row has besides its own.
ROW_COLUMNS = ["file_name", "line_no", "run_id"]


@dataclass
class CsvColumn:
    """A column name as written in the headers, its type, and its name in the staged table."""

    name: str
    type: str
    stored_as: str


def fields(parsed: DataFrame) -> DataFrame:
    """One row per field of every well-formed data line; ``value`` is null for an NA token."""
    well_formed = parsed.where(F.col("n_fields") == F.col("n_expected"))
    cells = well_formed.select("file_name", "line_no", F.posexplode(F.arrays_zip("header", "fields")).alias("position", "cell"))
    return cells.select(
        "file_name", "line_no", "position", F.col("cell.header").alias("column_name"), na_to_null(F.col("cell.fields")).alias("value")
    )


def is_number(value: Column) -> Column:
    return value.rlike(_NUMBER)


def column_types(cells: DataFrame) -> DataFrame:
    """``column_name`` and ``column_type`` of every name; a name without values counts as number."""
    all_numbers = F.coalesce(F.bool_and(is_number(F.col("value"))), F.lit(True))
    return cells.groupBy("column_name").agg(F.when(all_numbers, NUMBER).otherwise(TEXT).alias("column_type"))


def typed_fields(cells: DataFrame, types: DataFrame) -> DataFrame:
    """Fields with their column's type, as ``number_value`` or ``text_value``."""
    # One row per column name; adaptive execution broadcasts it while it is small.
    number = F.col("column_type") == NUMBER
    return cells.join(types, "column_name").select(
        "file_name",
        "line_no",
        "position",
        "column_name",
        "column_type",
        F.when(number, F.col("value").try_cast("double")).alias("number_value"),
        F.when(~number, F.col("value")).alias("text_value"),
    )


def stored_columns(types: list[tuple[str, str]]) -> list[CsvColumn]:
    """Names for the staged table, where upper and lower case are the same name.

    A name that is taken, or empty, gets the first free number behind it.
    """
    taken, out = {c.lower() for c in ROW_COLUMNS}, []
    for name, kind in sorted(types):
        stored, n = name or "column", 1
        while stored.lower() in taken:
            n += 1
            stored = f"{name or 'column'}_{n}"
        taken.add(stored.lower())
        out.append(CsvColumn(name, kind, stored))
    return out


def staged_rows(parsed: DataFrame, columns: list[CsvColumn], run_id: int) -> DataFrame:
    """One row per well-formed line with a typed column per name, null where its file lacks the name.

    Where a header repeats a name, the first such column counts.
    """
    well_formed = parsed.where(F.col("n_fields") == F.col("n_expected"))

    def value(column: CsvColumn) -> Column:
        place = F.array_position("header", F.lit(column.name)).cast("int")
        text = na_to_null(F.when(place > 0, F.try_element_at(F.col("fields"), place)))
        return (text.try_cast("double") if column.type == NUMBER else text).alias(column.stored_as)

    return well_formed.select("file_name", "line_no", *map(value, columns), F.lit(run_id).cast("int").alias("run_id"))
