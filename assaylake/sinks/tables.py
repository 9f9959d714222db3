"""Writing staged and derived tables as Parquet datasets.

``replace`` discards the old rows and schema, ``append`` adds rows (creating the table
when absent) and ``replace_partitions`` swaps only the run slices present in the frame.
Each writer counts the rows it wrote with an observation on the same pass, so reporting
a table's size costs no second scan.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class SameTableError(ValueError):
    """Raised when a job would overwrite the table it is reading from."""


def _norm(path: str) -> str:
    parsed = urlparse(path)
    p = parsed.path if parsed.scheme in ("", "file") else path
    return os.path.normpath(p).rstrip("/")


def refuse_same_table(source: str, target: str) -> None:
    """Overwriting a table from a lazy read of itself would leave it empty; refuse it."""
    if _norm(source) == _norm(target):
        raise SameTableError(f"target {target!r} is the source table; choose another target")


def _write(df: DataFrame, path: str, mode: str, partition_by: list[str] | None = None, **options: str) -> int:
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("n_rows"))
    writer = observed.write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("n_rows", 0))


def replace(df: DataFrame, path: str, **options: str) -> int:
    """Replace the table at ``path`` with ``df``; returns the number of rows written. ``options`` are the Parquet writer's."""
    return _write(df, path, "overwrite", **options)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Append ``df`` to the table at ``path``, creating it when absent; returns rows written.

    With ``partition_by`` the rows go to their partition folders, leaving others untouched.
    """
    return _write(df, path, "append", partition_by)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> int:
    """Replace only the partitions (e.g. runs) present in ``df``; others stay untouched.

    An empty ``df`` writes nothing and leaves every existing slice in place.
    """
    return _write(df, path, "overwrite", partition_by, partitionOverwriteMode="dynamic")


def replace_all(tables: dict[str, DataFrame], max_parallel: int = 4, **options: str) -> dict[str, int]:
    """Replace several independent tables at once (name -> path is the dict key's path).

    Each write is its own Spark job submitted from its own thread, so small writes overlap
    instead of queueing; the cluster scheduler shares executors between them.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        futures = {path: pool.submit(replace, df, path, **options) for path, df in tables.items()}
        return {path: f.result() for path, f in futures.items()}


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by this module."""
    return spark.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when a readable table has been written at ``path``."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
