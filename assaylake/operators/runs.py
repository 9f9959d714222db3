"""Run tagging: every staged row carries the id of the load that produced it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stamp_run(df: DataFrame, run_id: int, column: str = "run_id") -> DataFrame:
    """Add or replace ``run_id`` as a 32-bit integer; rows are otherwise unchanged.

    ``withColumn`` keeps an existing column's position and appends a new one.
    """
    return df.withColumn(column, F.lit(run_id).cast("int"))


def select_run(df: DataFrame, run_id: int, column: str = "run_id") -> DataFrame:
    """Rows of one run; the predicate reaches the Parquet scan or the JDBC query."""
    return df.where(F.col(column) == F.lit(run_id))
