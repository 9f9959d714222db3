"""A protein master kept current as runs arrive.

Unlike the per-run master, this one has a single row per protein: its latest record, with study
statistics over the latest version of every observation. A new run recomputes only the proteins
it touches: those it names, and those that lose an observation to a correction.

The lake holds what this takes: the latest records and observations, each protein's last run, and
the proteins every load has to recompute. These are written down before anything else changes
and ticked off last, so the load after an interrupted one finishes its work.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import tables as T
from assaylake.operators import history as H
from assaylake.operators import marts as M
from assaylake.operators.ordering import materialize
from assaylake.sinks import merge
from assaylake.sinks import tables as sink

MASTER = "current_protein_master"
COLUMNS = [
    *M.INFO_COLUMNS,
    *[name for _, name in M.METRIC_RENAMES],
    "n_mice_tested",
    "n_tissues_tested",
    "overall_mean_conc",
    "last_run_id",
]
_OBSERVED = ["obs_id", "recorded_at", "protein_id", "mouse_id", "tissue", M.CONC]


def _held(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, or one without rows where nothing was written yet."""
    return merge.read_current(spark, path, like.columns) if sink.exists(spark, path) else like.limit(0)


def _unfinished(spark: SparkSession, lake: str) -> tuple[list[str], DataFrame]:
    """Loads that have not been finished, and the proteins they touch."""
    touched = spark.read.parquet(f"{lake}/touched_proteins")
    done = f"{lake}/finished_loads"
    finished = [r.load for r in spark.read.parquet(done).collect()] if sink.exists(spark, done) else []  # one per load
    left = touched.where(~F.col("load").isin(finished))
    return [r.load for r in left.select("load").distinct().collect()], left.select("protein_id").distinct()


def add_rows(records: DataFrame, measurements: DataFrame, lake: str, buckets: int = merge.DEFAULT_BUCKETS) -> None:
    """Bring the master in ``lake`` up to date with newly staged protein records and measurements.

    Rows may come in any order and more than once. Rows without a protein id give no master row,
    but a correction without one still takes its observation from the protein that had it.
    """
    spark = records.sparkSession
    names = [(df.select("protein_id", F.col("run_id").cast("long").alias("last_run_id"))) for df in (records, measurements)]
    last_runs = materialize(names[0].unionByName(names[1]).groupBy("protein_id").agg(F.max("last_run_id").alias("last_run_id")))
    if last_runs.isEmpty():
        return
    records = H.flatten_records(records.where(F.col("protein_id").isNotNull()))
    observed, newest = measurements.select(*_OBSERVED), [F.col("recorded_at").desc()]

    load, paths = uuid.uuid4().hex, {name: f"{lake}/{name}" for name in ("latest_records", "latest_observations", "last_runs")}
    # Superseded versions may name a protein too many here, which is then worked out again to the same row.
    held = paths["latest_observations"]
    before = merge.read_versions(spark, held, observed.columns) if sink.exists(spark, held) else observed.limit(0)
    before, again = before.alias("b"), observed.select("obs_id").alias("a")
    corrected = before.join(again, F.col("b.obs_id").eqNullSafe(F.col("a.obs_id")), "left_semi").select("protein_id")
    touched = last_runs.select("protein_id").unionByName(corrected).distinct()
    sink.append(touched.withColumn("load", F.lit(load)), f"{lake}/touched_proteins", ["load"])

    with ThreadPoolExecutor(3) as pool:
        jobs = [
            pool.submit(put, spark, paths[name], rows, [key], order, buckets)
            for put, name, rows, key, order in (
                (merge.merge_into, "latest_records", records, "protein_id", H.latest_first()),
                # By far the largest table, and a run's observations are spread over all of it.
                (merge.merge_in_turn, "latest_observations", observed, "obs_id", newest),
                (merge.merge_into, "last_runs", last_runs, "protein_id", [F.col("last_run_id").desc()]),
            )
        ]
        for job in jobs:
            job.result()

    loads, touched = _unfinished(spark, lake)
    latest, runs = _held(spark, paths["latest_records"], records), _held(spark, paths["last_runs"], last_runs)
    observations = observed.limit(0)
    if sink.exists(spark, held):
        observations = merge.read_latest(spark, held, observed.columns, ["obs_id"], newest)
    stats = M.protein_study_stats(observations.join(touched, "protein_id", "left_semi"))
    rows = latest.join(touched, "protein_id", "left_semi").join(stats, "protein_id", "left").join(runs, "protein_id", "left")
    rows = rows.withColumnsRenamed(dict(M.METRIC_RENAMES)).select(*COLUMNS)
    merge.put_rows(spark, f"{lake}/{MASTER}", materialize(rows), ["protein_id"], buckets)
    sink.append(spark.createDataFrame([(name,) for name in loads], "load string"), f"{lake}/finished_loads")


def maintain_protein_master(
    spark: SparkSession, data_dir: str, first_through: int = 46, lake: str | None = None, buckets: int = 16
) -> DataFrame:
    """Build the current master from the runs up to ``first_through``, then add every later run by itself.

    A load rewrites the buckets it touches: give a lake with many proteins more ``buckets``, and
    always the same number.
    """
    root = T.job_lake(spark, "maintain_protein_master", lake)
    records, measurements = (T.read_table(spark, data_dir, name) for name in (T.PROTEIN_RECORDS, T.IN_VIVO_MEASUREMENTS))
    runs = records.select("run_id").unionByName(measurements.select("run_id")).where(F.col("run_id") > first_through)
    add_rows(*(df.where(F.coalesce(F.col("run_id") <= first_through, F.lit(True))) for df in (records, measurements)), root, buckets)
    for run in [r.run_id for r in runs.distinct().orderBy("run_id").collect()]:  # one entry per run
        add_rows(*(df.where(F.col("run_id") == run) for df in (records, measurements)), root, buckets)
    return merge.read_current(spark, f"{root}/{MASTER}", COLUMNS)
