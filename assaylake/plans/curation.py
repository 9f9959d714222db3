"""Curation jobs: deduplication, upserts, standardized views, histories and cleaned copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import tables as T
from assaylake.functions.text import normalize_sequence
from assaylake.operators import history as H
from assaylake.operators.cleaning import DEFAULT_THRESHOLD, threshold_filter
from assaylake.operators.dedupe import distinct_rows, latest_measurements, merge_latest
from assaylake.operators.ordering import materialize
from assaylake.operators.standardize import standardize_bindings as _std_bindings
from assaylake.operators.standardize import standardize_measurements as _std_measurements
from assaylake.sinks import tables as sink


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return T.read_table(spark, data_dir, name)


def _replace_derived(spark: SparkSession, merged: DataFrame, path: str, reads_target: bool) -> None:
    """Replace the table at ``path`` with ``merged``; when ``merged`` reads that table, the
    result is first materialized so the overwrite never deletes its own input."""
    if reads_target:
        merged = materialize(merged)
    sink.replace(merged, path)


def dedupe_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements without exact re-deliveries; corrections (new recorded_at) stay."""
    return distinct_rows(_read(spark, data_dir, T.IN_VIVO_MEASUREMENTS), ["obs_id", "recorded_at"])


def dedupe_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binding rows staged twice kept once."""
    return distinct_rows(_read(spark, data_dir, T.BINDING_ASSAYS), ["run_id", "file_name", "line_no"])


def measurement_corrections_upsert(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Merge measurements into a current-state table keyed by ``obs_id`` (latest recorded_at wins)."""
    path = f"{T.job_lake(spark, 'measurement_corrections_upsert', lake)}/current_in_vivo_measurements"
    meas = _read(spark, data_dir, T.IN_VIVO_MEASUREMENTS)
    current = sink.read(spark, path) if sink.exists(spark, path) else None
    merged = latest_measurements(meas) if current is None else merge_latest(
        current, meas, ["obs_id"], [F.col("recorded_at").desc()]
    )
    _replace_derived(spark, merged, path, current is not None)
    return sink.read(spark, path)


def standardize_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed measurements: sample date, normalized tissue and payload, invalid numbers nulled."""
    return _std_measurements(_read(spark, data_dir, T.IN_VIVO_MEASUREMENTS))


def standardize_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bindings: experiment day, normalized buffer, non-finite affinities nulled."""
    return _std_bindings(_read(spark, data_dir, T.BINDING_ASSAYS))


def latest_protein_version(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Upsert all staged protein records into the current-state table and return it."""
    path = f"{T.job_lake(spark, 'latest_protein_version', lake)}/current_protein_records"
    current = sink.read(spark, path) if sink.exists(spark, path) else None
    merged = H.upsert_latest_version(current, _read(spark, data_dir, T.PROTEIN_RECORDS))
    _replace_derived(spark, merged, path, current is not None)
    return sink.read(spark, path)


def protein_version_history(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Each protein's content versions across runs, with the run range each was valid for.

    The history table lives in the lake with the list of runs merged so far. A first call
    builds it from every staged run in one job; later calls merge each run not yet seen,
    in ascending order, closing the versions it replaces. When a run arrives after later ones,
    the proteins it holds get their history anew. A rerun changes nothing.
    """
    root = T.job_lake(spark, "protein_version_history", lake)
    path, done_path = f"{root}/protein_version_history", f"{root}/protein_version_history_runs"
    records = _read(spark, data_dir, T.PROTEIN_RECORDS)
    runs = records.select("run_id").distinct()
    if not sink.exists(spark, path):
        sink.replace(H.version_history(H.run_versions(records)).select(*H.HISTORY_COLUMNS), path)
        sink.replace(runs, done_path)
        return sink.read(spark, path)
    done = sink.read(spark, done_path)
    new_runs = [r[0] for r in runs.join(done, "run_id", "left_anti").orderBy("run_id").collect()]  # one row per run
    if new_runs and new_runs[0] < (done.agg(F.max("run_id")).first()[0] or 0):
        known = records.join(done, "run_id", "left_semi").unionByName(records.where(F.col("run_id").isin(new_runs)))
        sink.replace(materialize(H.rebuild_proteins(sink.read(spark, path), known, new_runs)), path)
        sink.append(spark.createDataFrame([(r,) for r in new_runs], "run_id long"), done_path)
        return sink.read(spark, path)
    for run in new_runs:
        merged = materialize(H.merge_run_into_history(sink.read(spark, path), records.where(F.col("run_id") == run)))
        sink.replace(merged.select(*H.HISTORY_COLUMNS), path)
        sink.append(spark.range(1).select(F.lit(run).cast("long").alias("run_id")), done_path)
    return sink.read(spark, path)


def sequence_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct proteins sharing a normalized sequence, grouped under the smallest protein id."""
    records = _read(spark, data_dir, T.PROTEIN_RECORDS)
    pairs = (
        records.where(F.col("protein_id").isNotNull())
        .select("protein_id", normalize_sequence("sequence").alias("seq"))
        .where(F.col("seq").isNotNull())
        .distinct()
    )
    groups = pairs.groupBy("seq").agg(
        F.min("protein_id").alias("group_id"), F.count(F.lit(1)).alias("n_proteins")
    ).where(F.col("n_proteins") >= 2)
    return pairs.join(groups, "seq").select(
        "protein_id", "group_id", "n_proteins", F.length("seq").alias("sequence_length")
    )


def clean_table(spark: SparkSession, source: str, column: str, target: str, threshold: float = DEFAULT_THRESHOLD) -> int:
    """The generic cleaner: copy rows of ``source`` whose ``column`` exceeds ``threshold``
    into ``target`` (replacing it), leaving the source intact; returns rows written."""
    sink.refuse_same_table(source, target)
    return sink.replace(threshold_filter(spark.read.parquet(source), column, threshold), target)


def _clean(spark: SparkSession, data_dir: str, table: str, column: str, threshold: float, lake: str | None, job: str) -> DataFrame:
    target = f"{T.job_lake(spark, job, lake)}/cleaned_{table}"
    clean_table(spark, T.table_path(data_dir, table), column, target, threshold)
    return sink.read(spark, target)


def clean_binding_affinity(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD, lake: str | None = None
) -> DataFrame:
    """Write binding rows with affinity above ``threshold`` to ``cleaned_binding_assays``."""
    return _clean(spark, data_dir, T.BINDING_ASSAYS, "affinity", threshold, lake, "clean_binding_affinity")


def clean_measurements_threshold(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD, lake: str | None = None
) -> DataFrame:
    """Write measurements with concentration above ``threshold`` to ``cleaned_in_vivo_measurements``."""
    return _clean(
        spark, data_dir, T.IN_VIVO_MEASUREMENTS, "concentration_ug_ml", threshold, lake, "clean_measurements_threshold"
    )
