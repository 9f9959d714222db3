"""Data quality jobs: type, value and key checks, quarantine, audits and reconciliation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake import tables as T
from assaylake.functions.dates import parse_calendar_date
from assaylake.functions.text import is_blank
from assaylake.operators import checks as C
from assaylake.operators import marts as M
from assaylake.sinks import tables as sink


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return T.read_table(spark, data_dir, name)


def type_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, date column and run: present date texts and those that do not parse."""
    meas = C.type_check_counts(_read(spark, data_dir, T.IN_VIVO_MEASUREMENTS), C.MEASUREMENTS, "date")
    bind = C.type_check_counts(_read(spark, data_dir, T.BINDING_ASSAYS), C.BINDINGS, "experiment_date")
    return meas.unionByName(bind)


def value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations per staged table, check and run, one aggregation per table."""
    parts = [
        C.value_check_counts(_read(spark, data_dir, T.IN_VIVO_MEASUREMENTS), C.MEASUREMENTS, C.measurement_value_rules()),
        C.value_check_counts(_read(spark, data_dir, T.BINDING_ASSAYS), C.BINDINGS, C.binding_value_rules()),
        C.value_check_counts(_read(spark, data_dir, T.PROTEIN_RECORDS), C.RECORDS, C.record_value_rules()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _without_match(per_key: DataFrame, keys: DataFrame, key: str = "protein_id") -> DataFrame:
    """Rows of the aggregated ``per_key`` whose key is null or absent from ``keys``.

    Written as a left join and a null test rather than an anti join, which the optimizer
    would move below the aggregation: the lookup then runs on one row per key instead of
    on every raw row, so a hot key is combined on the map side first.
    """
    flagged = per_key.join(keys.select(key, F.lit(True).alias("_matched")), key, "left")
    return flagged.where(F.col("_matched").isNull()).drop("_matched")


def _orphans(rows: DataFrame, registered: DataFrame, aggs: list) -> DataFrame:
    return _without_match(rows.groupBy("protein_id").agg(*aggs), registered)


def orphan_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements whose protein is null or not registered in any protein record."""
    registered = C.registered_proteins(_read(spark, data_dir, T.PROTEIN_RECORDS))
    meas = _read(spark, data_dir, T.IN_VIVO_MEASUREMENTS)
    return _orphans(
        meas,
        registered,
        [
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("run_id").alias("n_runs"),
            F.min("recorded_at").alias("first_recorded_at"),
        ],
    )


def orphan_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binding experiments whose protein is null or not registered in any protein record."""
    registered = C.registered_proteins(_read(spark, data_dir, T.PROTEIN_RECORDS))
    bind = _read(spark, data_dir, T.BINDING_ASSAYS)
    return _orphans(
        bind, registered, [F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_name").alias("n_files")]
    )


def untested_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered proteins with no in vivo measurement in any run."""
    records = _read(spark, data_dir, T.PROTEIN_RECORDS).where(F.col("protein_id").isNotNull())
    per_protein = records.groupBy("protein_id").agg(
        F.min("run_id").alias("first_run_id"), F.count(F.lit(1)).alias("n_records")
    )
    measured = _read(spark, data_dir, T.IN_VIVO_MEASUREMENTS).where(F.col("protein_id").isNotNull()).select("protein_id").distinct()
    return _without_match(per_protein, measured)


def duplicate_protein_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proteins staged two or more times in one run, with documents and distinct versions."""
    records = _read(spark, data_dir, T.PROTEIN_RECORDS).where(F.col("protein_id").isNotNull())
    content = F.struct(*[c for c in records.columns if c not in ("doc_name", "position")])
    agg = records.groupBy("run_id", "protein_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("doc_name").alias("n_docs"),
        F.count_distinct(content).alias("n_versions"),
    )
    return agg.where(F.col("n_rows") >= 2)


def run_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per run in each staged table, with unregistered runs and clock skew flagged."""
    tagged = (
        _read(spark, data_dir, T.PROTEIN_RECORDS).select("run_id", F.lit(0).alias("t"))
        .unionByName(_read(spark, data_dir, T.BINDING_ASSAYS).select("run_id", F.lit(1).alias("t")))
        .unionByName(_read(spark, data_dir, T.IN_VIVO_MEASUREMENTS).select("run_id", F.lit(2).alias("t")))
    )
    counts = tagged.groupBy("run_id").agg(
        F.count_if(F.col("t") == 0).alias("n_protein_records"),
        F.count_if(F.col("t") == 1).alias("n_binding_rows"),
        F.count_if(F.col("t") == 2).alias("n_measurements"),
    )
    # The ledger holds one row per run: ordering it in one partition stays small.
    ledger = _read(spark, data_dir, T.ASSAY_RUNS).select("run_id", "start_date_time")
    prev = F.lag("start_date_time").over(Window.orderBy("run_id"))
    ledger = ledger.select(
        "run_id",
        "start_date_time",
        F.coalesce(F.col("start_date_time") < prev, F.lit(False)).alias("started_before_previous"),
        F.lit(True).alias("registered"),
    )
    out = ledger.join(counts, "run_id", "full")
    return out.select(
        F.col("run_id").cast("long").alias("run_id"),
        F.coalesce("registered", F.lit(False)).alias("registered"),
        "start_date_time",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_protein_records", "n_binding_rows", "n_measurements")],
        "started_before_previous",
    )


def _fk_and_value_counts(
    df: DataFrame, table_name: str, registered: DataFrame, ledger: DataFrame, rules, date_column: str | None
) -> DataFrame:
    """All checks of one staged table in one pass: (run_id, table_name, check_name, n_failed)."""
    all_rules = list(rules)
    if date_column:
        [(name, _, failed)] = C.date_rules(date_column)
        all_rules.append((f"{name}_type", failed))
    per_key = df.groupBy("run_id", "protein_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(r).alias(n) for n, r in all_rules]
    )
    flagged = per_key.join(
        registered.select("protein_id", F.lit(True).alias("_known")), "protein_id", "left"
    ).join(F.broadcast(ledger.select("run_id", F.lit(True).alias("_ledger"))), "run_id", "left")
    per_run = flagged.groupBy("run_id").agg(
        *[F.sum(n).alias(n) for n, _ in all_rules],
        F.sum(F.when(F.col("_known").isNull(), F.col("_rows")).otherwise(0)).alias("protein_fk"),
        F.sum(F.when(F.col("_ledger").isNull(), F.col("_rows")).otherwise(0)).alias("run_fk"),
    )
    names = [n for n, _ in all_rules] + ["protein_fk", "run_fk"]
    return C.unpivot_counts(per_run, table_name, names).select("run_id", "table_name", "check_name", "n_failed")


def compute_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every type, value and key check, one row per (run_id, table_name, check_name)."""
    records = _read(spark, data_dir, T.PROTEIN_RECORDS)
    registered = C.registered_proteins(records)
    # The run ledger has one row per run and is fixed in size, so broadcasting it is safe.
    ledger = _read(spark, data_dir, T.ASSAY_RUNS).select("run_id").distinct()
    meas = _fk_and_value_counts(
        _read(spark, data_dir, T.IN_VIVO_MEASUREMENTS), C.MEASUREMENTS, registered, ledger,
        C.measurement_value_rules(), "date",
    )
    bind = _fk_and_value_counts(
        _read(spark, data_dir, T.BINDING_ASSAYS), C.BINDINGS, registered, ledger,
        C.binding_value_rules(), "experiment_date",
    )
    rec = C.value_check_counts(records, C.RECORDS, C.record_value_rules()).select(
        "run_id", "table_name", "check_name", "n_failed"
    )
    return meas.unionByName(bind).unionByName(rec)


def run_data_checks(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Run all checks and append the counts to the ``data_checks`` table; return this run's rows."""
    root = T.job_lake(spark, "run_data_checks", lake)
    rows = compute_data_checks(spark, data_dir)
    # Appended rows of one job share a batch id, so this call's rows can be read back alone.
    batch = F.lit(uuid.uuid4().hex)
    sink.append(rows.withColumn("check_batch", batch), f"{root}/data_checks")
    written = sink.read(spark, f"{root}/data_checks")
    return written.where(F.col("check_batch") == batch).drop("check_batch")


QUARANTINE_REASONS = [
    "unknown_run",
    "unknown_protein",
    "bad_concentration",
    "bad_timepoint",
    "bad_date",
    "missing_tissue",
]


def classify_measurements(measurements: DataFrame, registered: DataFrame, ledger_runs: DataFrame) -> DataFrame:
    """Each measurement with ``reason``: its first failing rule, or null when clean."""
    joined = measurements.join(
        F.broadcast(ledger_runs.select("run_id", F.lit(True).alias("_run_ok"))), "run_id", "left"
    ).join(registered.select("protein_id", F.lit(True).alias("_protein_ok")), "protein_id", "left")
    c = F.col("concentration_ug_ml")
    tp = F.col("timepoint")
    reason = (
        F.when(F.col("_run_ok").isNull(), "unknown_run")
        .when(F.col("_protein_ok").isNull(), "unknown_protein")
        .when(c.isNull() | F.isnan(c) | (c < 0), "bad_concentration")
        .when(tp.isNull() | (tp < 0), "bad_timepoint")
        .when(parse_calendar_date("date").isNull(), "bad_date")
        .when(is_blank("tissue"), "missing_tissue")
    )
    return joined.withColumn("reason", reason).drop("_run_ok", "_protein_ok")


def quarantine_bad_measurements(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Write clean measurements and quarantined ones (with reason); return the quarantine."""
    root = T.job_lake(spark, "quarantine_bad_measurements", lake)
    meas = _read(spark, data_dir, T.IN_VIVO_MEASUREMENTS)
    registered = C.registered_proteins(_read(spark, data_dir, T.PROTEIN_RECORDS))
    ledger = _read(spark, data_dir, T.ASSAY_RUNS).select("run_id").distinct()
    tagged = classify_measurements(meas, registered, ledger).select(*meas.columns, "reason")
    sink.replace_all(
        {
            f"{root}/clean_in_vivo_measurements": tagged.where(F.col("reason").isNull()).drop("reason"),
            f"{root}/quarantined_in_vivo_measurements": tagged.where(F.col("reason").isNotNull()).select(
                "obs_id", "recorded_at", "run_id", "reason"
            ),
        }
    )
    return sink.read(spark, f"{root}/quarantined_in_vivo_measurements")


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: measurement rows, rows accounted for by the pk summary, and mart sizes."""
    meas = _read(spark, data_dir, T.IN_VIVO_MEASUREMENTS)
    pk = M.pk_stats(meas, ["run_id", *M.PK_KEYS]).groupBy("run_id").agg(
        F.sum("n_observations").alias("pk_total"), F.count(F.lit(1)).alias("pk_groups")
    )
    exposure = meas.groupBy("run_id", *M.EXPOSURE_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    exposure = exposure.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("exposure_groups"), F.sum("_n").alias("n_measurements")
    )
    out = exposure.join(pk, "run_id", "full")
    return out.select(
        "run_id",
        F.coalesce("n_measurements", F.lit(0)).cast("long").alias("n_measurements"),
        F.coalesce("pk_total", F.lit(0)).cast("long").alias("pk_total"),
        F.coalesce("pk_groups", F.lit(0)).cast("long").alias("pk_groups"),
        F.coalesce("exposure_groups", F.lit(0)).cast("long").alias("exposure_groups"),
        (F.coalesce("pk_total", F.lit(0)) == F.coalesce("n_measurements", F.lit(0))).alias("balanced"),
    )
