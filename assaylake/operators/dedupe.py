"""Removing repeated rows and keeping the latest version of a keyed row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, identifying: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row; nulls equal each other and NaN equals NaN.

    When rows equal in ``identifying`` are known to be identical, deduplicating on those
    columns alone gives the same rows with a narrower shuffle key.
    """
    return df.dropDuplicates(list(identifying)) if identifying else df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per ``keys``, the row that sorts first by ``order`` (give descending columns for latest).

    ``row_number() == 1`` lets Spark insert a partial top-1 before the shuffle, so repeated
    versions of a key are thinned on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_measurements(measurements: DataFrame) -> DataFrame:
    """Each observation's row with the greatest ``recorded_at`` (corrections win)."""
    return latest_per_key(measurements, ["obs_id"], [F.col("recorded_at").desc()])


def merge_latest(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Upsert: the union of the current table and new rows, keeping the winner per key.

    Applying batches one at a time in any order gives the same table as applying them all
    at once, because the winner is chosen by the row's own ordering columns.
    """
    both = incoming if current is None else current.unionByName(incoming)
    return latest_per_key(both, keys, order)
