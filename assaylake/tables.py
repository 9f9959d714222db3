"""Locating input tables, the lake that jobs write to, and checkpoint storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Staged and raw tables of the assay domain, one Parquet dataset each.
ASSAY_RUNS = "assay_runs"
PROTEIN_RECORDS = "protein_records"
PROTEIN_DOCUMENTS = "protein_documents"
BINDING_ASSAYS = "binding_assays"
BINDING_LINES = "binding_lines"
IN_VIVO_MEASUREMENTS = "in_vivo_measurements"

#: Session setting naming the root folder under which jobs write their tables.
LAKE_CONF = "assaylake.lake.dir"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def latest_run(spark: SparkSession, data_dir: str) -> int:
    """The largest run id in the run ledger of ``data_dir`` (0 when the ledger is empty)."""
    top = read_table(spark, data_dir, ASSAY_RUNS).select(F.max("run_id")).first()[0]
    return 0 if top is None else int(top)


def lake_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``assaylake.lake.dir`` or the SQL warehouse.

    On a cluster both name shared storage; nothing falls back to a machine-local folder.
    """
    root = spark.conf.get(LAKE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_lake(spark: SparkSession, job: str, lake: str | None = None) -> str:
    """The lake a job writes to: ``lake`` when given, else a fresh folder for this call."""
    if lake:
        return lake.rstrip("/")
    return f"{lake_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Read from the session; a SparkContext checkpoint folder set by the caller is used
    next. Only when neither is set (as in a local test session) does a folder under the
    lake root serve instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext handle
        current = None
    if current:
        return current.rstrip("/")
    return f"{lake_root(spark)}/_checkpoints"
