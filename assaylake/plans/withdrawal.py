"""Withdrawing a faulty run from the staged tables and from everything built on them.

The tables live together in versions. A withdrawal writes the next version and then records it
in ``versions``, so readers see the old state or the new one, never a mixture, and a withdrawal
that stops half-way changes nothing. Earlier versions stay for review.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import tables as T
from assaylake.operators import history as H
from assaylake.operators.dedupe import latest_measurements, latest_per_key
from assaylake.operators.ordering import materialize
from assaylake.plans import marts
from assaylake.sinks import tables as sink

STAGED = [T.PROTEIN_RECORDS, T.BINDING_ASSAYS, T.IN_VIVO_MEASUREMENTS]
PER_RUN = ["pk_summary_all_runs", "protein_master_all_runs"]
LATEST_PROTEINS, LATEST_MEASUREMENTS = "latest_protein_version", "measurement_corrections_upsert"
#: Tables that hold one current row per key, and the key.
CURRENT = {LATEST_PROTEINS: "protein_id", LATEST_MEASUREMENTS: "obs_id"}
TABLES = [*STAGED, *PER_RUN, *CURRENT]


def current_version(spark: SparkSession, lake: str) -> str | None:
    """Folder of the latest complete version, or None where there is none yet."""
    if not sink.exists(spark, f"{lake}/versions"):
        return None
    latest = spark.read.parquet(f"{lake}/versions").agg(F.max_by("folder", "number")).first()[0]
    return f"{lake}/{latest}"


def _publish(spark: SparkSession, lake: str, tables: dict[str, DataFrame], withdrawn: int | None) -> str:
    """Write all ``tables`` as the next version; recording it is the last step."""
    folder = f"version-{uuid.uuid4().hex[:12]}"
    sink.replace_all({f"{lake}/{folder}/{name}": df for name, df in tables.items()}, compression="zstd")  # versions are kept
    versions = f"{lake}/versions"
    number = spark.read.parquet(versions).count() if sink.exists(spark, versions) else 0  # one row per withdrawal
    entry = spark.createDataFrame([(number, folder, withdrawn)], "number long, folder string, withdrawn_run long")
    sink.append(entry, versions)
    return f"{lake}/{folder}"


def build_all(spark: SparkSession, data_dir: str, lake: str) -> str:
    """Copy the staged tables into ``lake`` and build the four tables that follow from them."""
    staged = {name: T.read_table(spark, data_dir, name) for name in STAGED}
    built = {
        "pk_summary_all_runs": marts.pk_summary_all_runs(spark, data_dir),
        "protein_master_all_runs": marts.protein_master_all_runs(spark, data_dir),
        LATEST_PROTEINS: H.upsert_latest_version(None, staged[T.PROTEIN_RECORDS]),
        LATEST_MEASUREMENTS: latest_measurements(staged[T.IN_VIVO_MEASUREMENTS]),
    }
    return _publish(spark, lake, staged | built, None)


def fall_back(current: DataFrame, candidates: DataFrame, key: str, order: Sequence[str], run_id: int) -> DataFrame:
    """Current rows without those of ``run_id``; their keys get the remaining candidate with the greatest ``order``, if any.

    The candidates are told apart by ``key`` and ``order`` alone. Only rows that take a place are
    then read whole, so the wide table is not shuffled for the few of them.
    """
    lost = current.where(F.col("run_id") == run_id).select(key)
    remaining = candidates.where(F.col("run_id") != run_id)
    latest_first = [F.col(c).desc() for c in order]
    places = latest_per_key(remaining.select(key, *order).join(lost, key, "left_semi"), [key], latest_first)
    places = materialize(places)
    same = [remaining[c].eqNullSafe(places[c]) for c in dict.fromkeys([key, *order])]
    taking = latest_per_key(remaining.join(places, same, "left_semi"), [key], latest_first)
    return current.where(F.col("run_id") != run_id).unionByName(taking)


def withdraw(spark: SparkSession, lake: str, run_id: int) -> DataFrame:
    """Remove run ``run_id`` from every table of ``lake`` and report what became of each.

    Per-run tables lose the run's rows. Where the run supplied a key's current row, the key's
    latest remaining version takes its place; only these keys are worked out anew. Withdrawing
    a run that has no rows writes nothing.

    Returns ``table_name``, ``n_before``, ``n_after`` and ``n_fallen_back``.
    """
    before = current_version(spark, lake)
    old = {name: sink.read(spark, f"{before}/{name}") for name in TABLES}
    after = before
    if any(not df.where(F.col("run_id") == run_id).isEmpty() for df in old.values()):
        new = {name: old[name].where(F.col("run_id") != run_id) for name in [*STAGED, *PER_RUN]}
        records = H.flatten_records(old[T.PROTEIN_RECORDS].where(F.col("protein_id").isNotNull()))
        new[LATEST_PROTEINS] = fall_back(old[LATEST_PROTEINS], records, "protein_id", ["run_id", "doc_name", "position"], run_id)
        new[LATEST_MEASUREMENTS] = fall_back(
            old[LATEST_MEASUREMENTS], old[T.IN_VIVO_MEASUREMENTS], "obs_id", ["recorded_at"], run_id
        )
        after = _publish(spark, lake, new, run_id)

    n_rows = F.count(F.lit(1))
    # What a table of current rows holds beyond the rows that stayed has fallen back to an earlier version.
    n_stayed = n_rows if after == before else F.count_if(F.col("run_id") != run_id)

    def sizes(folder: str, **counts: Column) -> DataFrame:
        named = [count.alias(name) for name, count in counts.items()]
        return _union([sink.read(spark, f"{folder}/{name}").agg(*named).withColumn("table_name", F.lit(name)) for name in TABLES])

    report = sizes(before, n_before=n_rows, n_stayed=n_stayed).join(sizes(after, n_after=n_rows), "table_name")
    fallen = F.when(F.col("table_name").isin(*CURRENT), F.col("n_after") - F.col("n_stayed")).otherwise(0)
    return report.select("table_name", "n_before", "n_after", fallen.cast("long").alias("n_fallen_back"))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def withdraw_run(spark: SparkSession, data_dir: str, run_id: int = 47, lake: str | None = None) -> DataFrame:
    """Withdraw run ``run_id`` from the tables in ``lake``, which are built first where missing."""
    root = T.job_lake(spark, "withdraw_run", lake)
    if current_version(spark, root) is None:
        build_all(spark, data_dir, root)
    return withdraw(spark, root, run_id)
