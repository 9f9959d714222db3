"""Data checks: type, value and key rules counted per table, check and run.

Every rule of a table is a boolean column; all of a table's rules are counted in one
aggregation, so each table is scanned once. Rows are first combined per (run_id,
protein_id) on the map side, which keeps the key lookups small and spreads a hot
protein over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.dates import parse_calendar_date
from assaylake.functions.numbers import is_infinite, is_nan
from assaylake.functions.text import is_blank

MEASUREMENTS = "in_vivo_measurements"
BINDINGS = "binding_assays"
RECORDS = "protein_records"


def date_rules(column: str) -> list[tuple[str, Column, Column]]:
    """(name, checked, failed) for a date text column: present values that do not parse."""
    c = F.col(column)
    checked = ~is_blank(c)
    return [(column, checked, checked & parse_calendar_date(c).isNull())]


def measurement_value_rules() -> list[tuple[str, Column]]:
    c = F.col("concentration_ug_ml")
    tp = F.col("timepoint")
    expected = F.when(F.col("payload").isNull(), F.col("protein_id")).otherwise(
        F.concat(F.col("protein_id"), F.lit("-"), F.col("payload"))
    )
    return [
        ("concentration_invalid", is_nan(c) | F.coalesce(c < 0, F.lit(False))),
        ("concentration_missing", c.isNull()),
        ("timepoint_invalid", tp.isNull() | F.coalesce(tp < 0, F.lit(False))),
        ("tissue_missing", is_blank("tissue")),
        ("molecule_mismatch", ~F.col("molecule").eqNullSafe(expected)),
    ]


def binding_value_rules() -> list[tuple[str, Column]]:
    a = F.col("affinity")
    return [
        ("affinity_invalid", is_nan(a) | is_infinite(a) | F.coalesce(a <= 0, F.lit(False))),
        ("affinity_missing", a.isNull()),
    ]


def record_value_rules() -> list[tuple[str, Column]]:
    return [
        ("metrics_missing", F.col("developability_metrics").isNull()),
        ("protein_id_missing", F.col("protein_id").isNull()),
    ]


def count_rules(
    df: DataFrame, group: Sequence[str], rules: Sequence[tuple[str, Column]]
) -> DataFrame:
    """One aggregation counting every rule: columns ``group`` + one count per rule name."""
    return df.groupBy(*group).agg(*[F.count_if(rule).alias(name) for name, rule in rules])


def unpivot_counts(
    wide: DataFrame, table_name: str, names: Sequence[str], id_col: str = "run_id"
) -> DataFrame:
    """(table_name, check_name, run_id, n_failed) rows from one column per check."""
    stacked = wide.unpivot([id_col], list(names), "check_name", "n_failed")
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "check_name",
        F.col(id_col).cast("long").alias("run_id"),
        F.col("n_failed").cast("long").alias("n_failed"),
    )


def type_check_counts(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """(table_name, column_name, run_id, n_checked, n_failed) for one date column."""
    [(name, checked, failed)] = date_rules(column)
    agg = df.groupBy("run_id").agg(
        F.count_if(checked).alias("n_checked"), F.count_if(failed).alias("n_failed")
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.lit(name).alias("column_name"),
        F.col("run_id").cast("long").alias("run_id"),
        "n_checked",
        "n_failed",
    )


def value_check_counts(df: DataFrame, table_name: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """(table_name, check_name, run_id, n_failed) for every rule and every run present."""
    return unpivot_counts(count_rules(df, ["run_id"], rules), table_name, [n for n, _ in rules])


def registered_proteins(records: DataFrame) -> DataFrame:
    """Distinct non-null protein ids of the protein records (the key set of the checks)."""
    return records.where(F.col("protein_id").isNotNull()).select("protein_id").distinct()
