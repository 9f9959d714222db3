"""The generic threshold cleaner: keep rows whose column strictly exceeds a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DEFAULT_THRESHOLD = 5.0


def threshold_filter(df: DataFrame, column: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows with ``column > threshold``; null and NaN rows are dropped, +Infinity is kept.

    A narrow filter: no shuffle, and Parquet row groups are skipped by their statistics.
    """
    return df.where((F.col(column) > F.lit(threshold)) & ~F.isnan(column))
