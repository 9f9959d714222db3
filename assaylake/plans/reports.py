"""Reporting jobs over the whole staged history: rankings, time courses, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake import tables as T
from assaylake.functions.dates import parse_calendar_date
from assaylake.functions.numbers import exceeds, is_infinite, valid_non_negative
from assaylake.functions.text import normalize_label
from assaylake.operators import marts as M
from assaylake.operators.dedupe import distinct_rows, latest_measurements, latest_per_key
from assaylake.operators.ordering import lower_median_rank, materialize, null_safe_join, value_at_rank
from assaylake.operators.quantiles import approx_quantile_aggs
from assaylake.operators.runs import select_run
from assaylake.operators.standardize import standardize_bindings

CONC = M.CONC
BINDING_ROW_ID = ["run_id", "file_name", "line_no"]
AFFINITY_THRESHOLD = 5.0
#: Rows that one task sorts and groups at most, or about so many, where all columns of a report are needed.
ROWS_PER_TASK = 500_000


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return T.read_table(spark, data_dir, name)


def _in_bounded_tasks(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt out by ``key`` to as many tasks as its rows need, so that a task's memory doesn't grow with them."""
    tasks = -(-df.count() // ROWS_PER_TASK)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), key)


def approx_distinct_mice_per_tissue(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct mice per tissue, in one pass."""
    meas = _read(spark, data_dir, T.IN_VIVO_MEASUREMENTS)
    return meas.groupBy("tissue").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("mouse_id", rsd).alias("approx_n_mice")
    )


def approx_concentration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of valid concentrations per payload."""
    meas = _read(spark, data_dir, T.IN_VIVO_MEASUREMENTS)
    c = F.col(CONC)
    valid = c.isNotNull() & ~F.isnan(c)
    agg = meas.groupBy("payload").agg(
        F.count_if(valid).alias("n_valid"),
        F.percentile_approx(F.when(valid, c), [0.1, 0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select(
        "payload", "n_valid", *[F.col("_p").getItem(i).alias(n) for i, n in enumerate(["p10", "p50", "p90"])]
    )


def approx_median_pk(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Rows and an approximate lower median concentration per run, protein, tissue and timepoint."""
    meas = _read(spark, data_dir, T.IN_VIVO_MEASUREMENTS)
    keys = ["run_id", *M.PK_KEYS]
    aggs, median = approx_quantile_aggs(CONC, 0.5, accuracy, "approx_median")
    return meas.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_observations"), *aggs).select(
        *keys, "n_observations", median
    )


def top_proteins_by_measurements(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most measured proteins and their share of all measurement rows."""
    meas = _read(spark, data_dir, T.IN_VIVO_MEASUREMENTS)
    total = meas.select(F.count(F.lit(1))).scalar()
    counts = meas.where(F.col("protein_id").isNotNull()).groupBy("protein_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    # orderBy + limit plans as a per-partition top-k merged once: no global sort.
    top = counts.orderBy(F.col("n_rows").desc(), F.col("protein_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("protein_id").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "protein_id", "n_rows", (F.col("n_rows") / total).alias("share")
    )


def top_exposure_per_tissue(spark: SparkSession, data_dir: str, k: int = 5, min_valid: int = 10) -> DataFrame:
    """Per normalized tissue, the ``k`` proteins with the highest mean valid concentration."""
    latest = latest_measurements(_read(spark, data_dir, T.IN_VIVO_MEASUREMENTS))
    rows = latest.select(normalize_label("tissue").alias("tissue_norm"), "protein_id", CONC).where(
        F.col("tissue_norm").isNotNull() & F.col("protein_id").isNotNull()
    )
    valid = valid_non_negative(CONC)
    per = rows.groupBy("tissue_norm", "protein_id").agg(
        F.count_if(valid).alias("n_valid"), F.avg(F.when(valid, F.col(CONC))).alias("mean_concentration")
    ).where(F.col("n_valid") >= min_valid)
    w = Window.partitionBy("tissue_norm").orderBy(F.col("mean_concentration").desc(), F.col("protein_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("tissue_norm", F.col("rank").cast("int"), "protein_id", "n_valid", "mean_concentration")


def exposure_timecourse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration time course per normalized tissue, payload and timepoint (latest versions)."""
    latest = latest_measurements(_read(spark, data_dir, T.IN_VIVO_MEASUREMENTS))
    keys = ["tissue_norm", "payload", "timepoint"]
    rows = materialize(
        latest.where(F.col("timepoint") >= 0).select(
            normalize_label("tissue").alias("tissue_norm"),
            "payload",
            "timepoint",
            F.when(valid_non_negative(CONC), F.col(CONC)).alias("_valid"),
        )
    )
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.count("_valid").alias("n_valid"),
        F.avg("_valid").alias("mean_concentration"),
    )
    med = value_at_rank(rows, keys, "_valid", lower_median_rank, "_n", "median_concentration", materialized=True).drop("_n")
    return null_safe_join(agg, med, keys).select(*keys, "n_observations", "n_valid", "mean_concentration", "median_concentration")


def mouse_study_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mouse: observations, proteins, tissues, runs and sampling date range (latest versions)."""
    latest = latest_measurements(_in_bounded_tasks(_read(spark, data_dir, T.IN_VIVO_MEASUREMENTS), "obs_id"))
    rows = latest.where(F.col("mouse_id").isNotNull()).select(
        "mouse_id",
        "protein_id",
        normalize_label("tissue").alias("_tissue"),
        "run_id",
        parse_calendar_date("date").alias("_day"),
    )
    return rows.groupBy("mouse_id").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.count_distinct("protein_id").alias("n_proteins"),
        F.count_distinct("_tissue").alias("n_tissues"),
        F.count_distinct("run_id").alias("n_runs"),
        F.min("_day").alias("first_sample_date"),
        F.max("_day").alias("last_sample_date"),
    )


def late_arrivals(spark: SparkSession, data_dir: str, max_days: int = 14) -> DataFrame:
    """Per run: rows, rows with a known sample date, rows arriving more than ``max_days`` late."""
    meas = _read(spark, data_dir, T.IN_VIVO_MEASUREMENTS)
    delay = F.datediff(F.to_date("recorded_at"), parse_calendar_date("date"))
    rows = meas.select("run_id", delay.alias("_delay"))
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("_delay").alias("n_dated"),
        F.count_if(F.col("_delay") > max_days).alias("n_late"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def _distinct_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows equal in run, file and line are identical, so those keys decide distinctness.
    return distinct_rows(_read(spark, data_dir, T.BINDING_ASSAYS), BINDING_ROW_ID)


def binding_summary_by_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiments, rows above the affinity threshold and kinetics statistics per protein."""
    b = _distinct_bindings(spark, data_dir)
    return b.groupBy("protein_id").agg(
        F.count(F.lit(1)).alias("n_experiments"),
        F.count_if(exceeds("affinity", AFFINITY_THRESHOLD)).alias("n_above_threshold"),
        F.avg("affinity").alias("mean_affinity"),
        F.min("affinity").alias("min_affinity"),
        F.max("affinity").alias("max_affinity"),
        F.avg("association_rate").alias("mean_association_rate"),
        F.avg("disassociation_rate").alias("mean_disassociation_rate"),
    )


def batch_affinity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and normalized buffer: rows, valid affinities, share at or below 5.0, median."""
    b = _distinct_bindings(spark, data_dir)
    a = F.col("affinity")
    valid = a.isNotNull() & ~F.isnan(a) & ~a.isin(float("inf"), float("-inf"))
    keys = ["batch", "buffer_norm"]
    rows = materialize(
        b.select("batch", normalize_label("buffer_conditions").alias("buffer_norm"), F.when(valid, a).alias("_valid"))
    )
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("_valid").alias("n_valid"),
        F.count_if(F.col("_valid") <= AFFINITY_THRESHOLD).alias("n_at_or_below"),
    )
    med = value_at_rank(rows, keys, "_valid", lower_median_rank, "_n", "median_affinity", materialized=True).drop("_n")
    return null_safe_join(agg, med, keys).select(*keys, "n_rows", "n_valid", "n_at_or_below", "median_affinity")


def latest_records(records: DataFrame) -> DataFrame:
    """Each protein's latest record: highest run, then greatest document name and position."""
    return latest_per_key(
        records.where(F.col("protein_id").isNotNull()),
        ["protein_id"],
        [F.col("run_id").desc(), F.col("doc_name").desc(), F.col("position").desc()],
    )


def protein_binding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered protein's latest record with in vivo statistics and binding counts."""
    latest = latest_records(_read(spark, data_dir, T.PROTEIN_RECORDS))
    m = F.col("developability_metrics")
    base = latest.select(
        "protein_id",
        "structure_type",
        "target",
        *[m.getField(s).alias(d) for s, d in M.METRIC_RENAMES],
    )
    meas = _read(spark, data_dir, T.IN_VIVO_MEASUREMENTS).groupBy("protein_id").agg(
        F.count_distinct("mouse_id").alias("n_mice_tested"), F.avg(CONC).alias("overall_mean_conc")
    )
    bind = _distinct_bindings(spark, data_dir).groupBy("protein_id").agg(
        F.count(F.lit(1)).alias("n_bindings"),
        F.count_if(exceeds("affinity", AFFINITY_THRESHOLD)).alias("n_strong_bindings"),
    )
    out = base.join(meas, "protein_id", "left").join(bind, "protein_id", "left")
    return out.select(
        "protein_id",
        "structure_type",
        "target",
        *[d for _, d in M.METRIC_RENAMES],
        F.coalesce("n_mice_tested", F.lit(0)).alias("n_mice_tested"),
        "overall_mean_conc",
        F.coalesce("n_bindings", F.lit(0)).alias("n_bindings"),
        F.coalesce("n_strong_bindings", F.lit(0)).alias("n_strong_bindings"),
    )


def run_to_run_pk_diff(spark: SparkSession, data_dir: str, run_a: int = 47, run_b: int = 48) -> DataFrame:
    """Pharmacokinetic groups of two runs classified as added, removed, changed or unchanged."""
    meas = _read(spark, data_dir, T.IN_VIVO_MEASUREMENTS)
    a = M.pk_stats(select_run(meas, run_a), M.PK_KEYS).select(
        *M.PK_KEYS, F.col("n_observations").alias("n_a"), F.col("mean_concentration").alias("mean_a"), F.lit(True).alias("_in_a")
    )
    b = M.pk_stats(select_run(meas, run_b), M.PK_KEYS).select(
        *M.PK_KEYS, F.col("n_observations").alias("n_b"), F.col("mean_concentration").alias("mean_b"), F.lit(True).alias("_in_b")
    )
    bb = b.select(*[F.col(k).alias(f"_b_{k}") for k in M.PK_KEYS], "n_b", "mean_b", "_in_b")
    cond = None
    for k in M.PK_KEYS:
        t = a[k].eqNullSafe(bb[f"_b_{k}"])
        cond = t if cond is None else cond & t
    j = a.join(bb, cond, "full")
    ma, mb = F.col("mean_a"), F.col("mean_b")
    both_nan = F.isnan(ma) & F.isnan(mb)
    means_differ = (
        F.when(ma.isNull() & mb.isNull(), F.lit(False))
        .when(ma.isNull() | mb.isNull(), F.lit(True))
        .when(both_nan, F.lit(False))
        .when(F.isnan(ma) | F.isnan(mb), F.lit(True))
        .when(ma == mb, F.lit(False))
        .when(is_infinite(ma) | is_infinite(mb), F.lit(True))
        .otherwise(F.abs(ma - mb) > F.lit(1e-9) * F.greatest(F.abs(ma), F.abs(mb)))
    )
    status = (
        F.when(F.col("_in_a").isNull(), "added")
        .when(F.col("_in_b").isNull(), "removed")
        .when((F.col("n_a") != F.col("n_b")) | means_differ, "changed")
        .otherwise("unchanged")
    )
    return j.select(
        *[F.when(F.col("_in_a").isNotNull(), F.col(k)).otherwise(F.col(f"_b_{k}")).alias(k) for k in M.PK_KEYS],
        "n_a",
        "mean_a",
        "n_b",
        "mean_b",
        status.alias("status"),
    )


def binding_affinity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per protein and experiment month: experiments, valid affinities and their lower median.

    Distinct binding rows are used; the month comes from the parsed experiment date (null
    when it does not parse); valid affinities are finite. Comparing months shows drift
    between batches and buffers over time.
    """
    std = standardize_bindings(_distinct_bindings(spark, data_dir))
    keys = ["protein_id", "experiment_month"]
    rows = materialize(
        std.select("protein_id", F.trunc("experiment_day", "month").alias("experiment_month"), F.col("affinity").alias("_valid"))
    )
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_experiments"), F.count("_valid").alias("n_valid"))
    med = value_at_rank(rows, keys, "_valid", lower_median_rank, "_n", "median_affinity", materialized=True).drop("_n")
    return null_safe_join(agg, med, keys).select(*keys, "n_experiments", "n_valid", "median_affinity")

