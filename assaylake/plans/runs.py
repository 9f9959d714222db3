"""Run lineage and whole-run jobs: the run ledger, completion records, incremental
summaries and the full refresh.

The lake holds the run ledger (``assay_runs``), staged tables, marts and the
``run_outputs`` completion table. A lake without a ledger adopts an existing one.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import tables as T
from assaylake.operators import marts as M
from assaylake.operators.ordering import materialize
from assaylake.operators.runs import select_run, stamp_run
from assaylake.plans import loads as L
from assaylake.plans.marts import PK_COLUMNS
from assaylake.sinks import tables as sink
from assaylake.sources import binding_csv as B
from assaylake.sources import protein_json as J

log = logging.getLogger(__name__)

DEFAULT_VERSION = "3.2.0"
DEFAULT_COMMIT = "0000000"
LEDGER_COLUMNS = "run_id bigint, de_version string, git_commit_hash string, start_date_time timestamp_ntz"


class UnknownRunError(ValueError):
    """Raised when a run id is not in the run ledger."""


class NoAcceptedDocuments(L.NoAcceptedDocumentsError):
    """Raised by the refresh when no protein document is accepted."""


def ledger_path(lake: str) -> str:
    return f"{lake}/assay_runs"


def adopt_ledger(spark: SparkSession, lake: str, existing: DataFrame | None) -> str:
    """Make sure the lake has a run ledger, copying ``existing`` rows into it when absent."""
    path = ledger_path(lake)
    if not sink.exists(spark, path):
        rows = existing if existing is not None else spark.createDataFrame([], LEDGER_COLUMNS)
        sink.append(rows.select("run_id", "de_version", "git_commit_hash", "start_date_time"), path)
    return path


def append_run(
    spark: SparkSession, ledger: str, version: str = DEFAULT_VERSION, commit: str = DEFAULT_COMMIT, run_id: int | None = None
) -> int:
    """Append a run to the ledger and return its id: ``run_id`` or one more than the largest.

    Computing the id is safe for a single writer; concurrent writers should pass ids.
    """
    current = sink.read(spark, ledger)
    if run_id is None:
        top = current.select(F.max("run_id")).first()[0]
        run_id = 1 if top is None else int(top) + 1
    elif not current.where(F.col("run_id") == run_id).isEmpty():
        raise ValueError(f"run {run_id} is already in the ledger")
    entry = spark.range(1).select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(version).alias("de_version"),
        F.lit(commit).alias("git_commit_hash"),
        F.localtimestamp().alias("start_date_time"),
    )
    sink.append(entry, ledger)
    return run_id


def register_run(
    spark: SparkSession,
    data_dir: str,
    version: str = DEFAULT_VERSION,
    commit: str = DEFAULT_COMMIT,
    run_id: int | None = None,
    lake: str | None = None,
) -> DataFrame:
    """Register a new run in the lake's ledger and return its ledger entry."""
    root = T.job_lake(spark, "register_run", lake)
    ledger = adopt_ledger(spark, root, T.read_table(spark, data_dir, T.ASSAY_RUNS))
    new_id = append_run(spark, ledger, version, commit, run_id)
    return sink.read(spark, ledger).where(F.col("run_id") == new_id)


STAGED_FOR_OUTPUTS = [T.PROTEIN_RECORDS, T.BINDING_ASSAYS, T.IN_VIVO_MEASUREMENTS]


def run_outputs(spark: SparkSession, tables: dict[str, str], run_id: int) -> DataFrame:
    """(run_id, table_name, location, n_rows): rows of ``run_id`` in each table, in one job."""
    parts = None
    for name, path in tables.items():
        sel = spark.read.parquet(path).where(F.col("run_id") == run_id).select(F.lit(name).alias("table_name"))
        parts = sel if parts is None else parts.unionByName(sel)
    counts = parts.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))
    names = spark.createDataFrame([(n, p) for n, p in tables.items()], "table_name string, location string")
    return names.join(counts, "table_name", "left").select(
        F.lit(run_id).cast("long").alias("run_id"),
        "table_name",
        "location",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


def record_run_outputs(spark: SparkSession, data_dir: str, run_id: int | None = None, lake: str | None = None) -> DataFrame:
    """Append one completion entry per staged table for run ``run_id`` (the latest run of the
    ledger when not given); fail for runs missing from the ledger."""
    run_id = T.latest_run(spark, data_dir) if run_id is None else run_id
    ledger = T.read_table(spark, data_dir, T.ASSAY_RUNS)
    if ledger.where(F.col("run_id") == run_id).isEmpty():
        raise UnknownRunError(f"run {run_id} is not in the run ledger")
    root = T.job_lake(spark, "record_run_outputs", lake)
    entries = run_outputs(spark, {n: T.table_path(data_dir, n) for n in STAGED_FOR_OUTPUTS}, run_id)
    batch = uuid.uuid4().hex
    sink.append(entries.withColumn("output_batch", F.lit(batch)), f"{root}/run_outputs")
    return sink.read(spark, f"{root}/run_outputs").where(F.col("output_batch") == batch).drop("output_batch")


PK_ALL_RUNS_COLUMNS = ["run_id", *PK_COLUMNS]


def incremental_pk_summary(spark: SparkSession, data_dir: str, first_through: int = 47, lake: str | None = None) -> DataFrame:
    """Build the all-runs pk summary from runs up to ``first_through``, then add each later
    run on its own, reading only that run's rows and appending only its groups.

    Runs that the table in ``lake`` already holds are left alone, so calling again adds nothing.
    """
    path = f"{T.job_lake(spark, 'incremental_pk_summary', lake)}/pk_summary_all_runs"
    meas = T.read_table(spark, data_dir, T.IN_VIVO_MEASUREMENTS)
    held = set()
    if sink.exists(spark, path):
        held = {r.run_id for r in read_run_partitioned(spark, path, ["run_id"]).distinct().collect()}
    missing = [r.run_id for r in meas.select("run_id").distinct().orderBy("run_id").collect() if r.run_id not in held]
    first, later = [r for r in missing if r <= first_through], [r for r in missing if r > first_through]
    if first or not held:
        base = M.pk_stats(meas.where(F.col("run_id").isin(first)), ["run_id", *M.PK_KEYS])
        sink.append(base.select(*PK_ALL_RUNS_COLUMNS), path, ["run_id"])
    for r in later:  # one entry per run
        sink.append(M.pk_stats(select_run(meas, r), ["run_id", *M.PK_KEYS]).select(*PK_ALL_RUNS_COLUMNS), path, ["run_id"])
    return read_run_partitioned(spark, path, PK_ALL_RUNS_COLUMNS)


def read_run_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A table partitioned by run folder, with ``run_id`` back as a bigint in ``columns`` order."""
    df = sink.read(spark, path)
    return df.select(*[F.col(c).cast("long").alias(c) if c == "run_id" else F.col(c) for c in columns])


MART_TABLES = ["pk_summary", "protein_master", "tissue_exposure_summary"]


def refresh(
    spark: SparkSession,
    binding_lines: DataFrame,
    documents: DataFrame,
    measurements: DataFrame,
    lake: str,
    ledger_seed: DataFrame | None = None,
    version: str = DEFAULT_VERSION,
    commit: str = DEFAULT_COMMIT,
) -> DataFrame:
    """Register a run, stage the three raw inputs under it, build the marts, record completion.

    All inputs are validated before any table is replaced, so a bad input leaves the
    previous run's tables intact. Completion entries are appended last; a restart after a
    stop registers a new run and replaces partial output.
    """
    ledger = adopt_ledger(spark, lake, ledger_seed)
    run_id = append_run(spark, ledger, version, commit)
    log.info("refresh registered run %d", run_id)

    # The three inputs are checked (and parsed once) in parallel jobs; nothing is replaced yet.
    with ThreadPoolExecutor(max_workers=3) as pool:
        lines_job = pool.submit(lambda: None if B.data_lines(binding_lines).isEmpty() else materialize(B.parsed_lines(binding_lines)))
        docs_job = pool.submit(
            lambda: materialize(J.with_verdicts(documents.withColumn("run_id", F.lit(run_id).cast("long"))))
        )
        meas_job = pool.submit(L.check_measurements, measurements)
        parsed, checked, _ = lines_job.result(), docs_job.result(), meas_job.result()
    if parsed is None:
        raise B.EmptyInputError("binding input holds no data row")
    if checked.where(F.col("verdict") == "ok").isEmpty():
        raise NoAcceptedDocuments("no protein document passed validation")
    log.info("refresh run %d: inputs validated", run_id)

    staged = {
        "protein_binding": B.stage_parsed(parsed, run_id),
        "protein_info": J.info_rows(checked),
        "protein_developability_metrics": J.metric_rows(checked),
        "in_vivo_measurements": stamp_run(measurements, run_id),
        "binding_line_quarantine": B.malformed_from_parsed(parsed),
        "rejected_protein_documents": J.rejected(checked),
    }
    counts = sink.replace_all({f"{lake}/{name}": df for name, df in staged.items()})
    written = {name: counts[f"{lake}/{name}"] for name in list(staged)[:4]}
    log.info("refresh run %d: staged tables written", run_id)

    info = select_run(sink.read(spark, f"{lake}/protein_info"), run_id)
    metrics = select_run(sink.read(spark, f"{lake}/protein_developability_metrics"), run_id)
    meas = select_run(sink.read(spark, f"{lake}/in_vivo_measurements"), run_id)
    marts = {
        "pk_summary": M.pk_summary(meas, run_id),
        "protein_master": M.protein_master_from_parts(
            info.select(*M.INFO_COLUMNS),
            metrics.select("protein_id", *[F.col(s).alias(d) for s, d in M.METRIC_RENAMES]),
            meas,
            run_id,
        ),
        "tissue_exposure_summary": M.tissue_exposure_summary(meas, run_id),
    }
    counts = sink.replace_all({f"{lake}/{name}": df for name, df in marts.items()})
    written.update({name: counts[f"{lake}/{name}"] for name in marts})
    log.info("refresh run %d: marts written", run_id)

    done = spark.createDataFrame(
        [(name, run_id, n, f"{lake}/{name}") for name, n in written.items()],
        "table_name string, run_id int, n_rows bigint, location string",
    )
    sink.append(done, f"{lake}/run_outputs")
    return done.select("table_name", "run_id", "n_rows")


def full_refresh(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION, commit: str = DEFAULT_COMMIT, lake: str | None = None
) -> DataFrame:
    """Run the whole load from the raw binding lines, documents and measurement delivery."""
    root = T.job_lake(spark, "full_refresh", lake)
    return refresh(
        spark,
        T.read_table(spark, data_dir, T.BINDING_LINES),
        T.read_table(spark, data_dir, T.PROTEIN_DOCUMENTS),
        T.read_table(spark, data_dir, T.IN_VIVO_MEASUREMENTS),
        root,
        ledger_seed=T.read_table(spark, data_dir, T.ASSAY_RUNS),
        version=version,
        commit=commit,
    )


REFRESH_TABLES = [
    "protein_binding",
    "protein_info",
    "protein_developability_metrics",
    "in_vivo_measurements",
    "pk_summary",
    "protein_master",
    "tissue_exposure_summary",
]


def run_completeness(spark: SparkSession, lake: str) -> DataFrame:
    """Audit a refreshed lake: per ledger run, its completion record and what the lake holds.

    ``completed`` is true when the run has completion entries; ``rows_recorded`` sums their
    row counts and ``rows_present`` counts the run's rows in the lake's staged tables and
    marts now. ``current`` is true when those agree (tables that are replaced keep only
    their latest run, so earlier complete runs show as not current).
    """
    ledger = sink.read(spark, ledger_path(lake)).select("run_id", "start_date_time")
    present = None
    for name in REFRESH_TABLES:
        path = f"{lake}/{name}"
        if not sink.exists(spark, path):
            continue
        part = spark.read.parquet(path).select(F.col("run_id").cast("long").alias("run_id"))
        present = part if present is None else present.unionByName(part)
    if present is None:
        present = spark.createDataFrame([], "run_id bigint")
    present = present.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_present"))
    outputs_path = f"{lake}/run_outputs"
    if sink.exists(spark, outputs_path):
        recorded = spark.read.parquet(outputs_path).groupBy(F.col("run_id").cast("long").alias("run_id")).agg(
            F.count(F.lit(1)).alias("n_tables_recorded"), F.sum("n_rows").alias("rows_recorded")
        )
    else:
        recorded = spark.createDataFrame([], "run_id bigint, n_tables_recorded bigint, rows_recorded bigint")
    out = ledger.join(recorded, "run_id", "left").join(present, "run_id", "left")
    rows_present = F.coalesce("rows_present", F.lit(0)).cast("long")
    rows_recorded = F.coalesce("rows_recorded", F.lit(0)).cast("long")
    return out.select(
        F.col("run_id").cast("long").alias("run_id"),
        "start_date_time",
        F.col("n_tables_recorded").isNotNull().alias("completed"),
        F.coalesce("n_tables_recorded", F.lit(0)).cast("long").alias("n_tables_recorded"),
        rows_recorded.alias("rows_recorded"),
        rows_present.alias("rows_present"),
        (F.col("n_tables_recorded").isNotNull() & (rows_recorded == rows_present)).alias("current"),
    )
