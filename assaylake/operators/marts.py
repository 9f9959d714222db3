"""The analytical tables ("marts") derived from staged measurements and protein records.

Every statistic is over ``concentration_ug_ml``. Grouping keys are compared exactly as
stored; null is a group of its own. The functions take staged rows already limited to
the runs of interest (see :func:`assaylake.operators.runs.select_run`) and need only the
columns they use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.ordering import lower_median_rank, null_safe_join, value_at_rank
from assaylake.operators.quantiles import approx_quantile_aggs, helper_columns
from assaylake.operators.runs import stamp_run

CONC = "concentration_ug_ml"
PK_KEYS = ["protein_id", "tissue", "timepoint"]
EXPOSURE_KEYS = ["tissue", "payload"]

#: Approximate-median accuracy of the tissue exposure table (rank error below n / accuracy).
EXPOSURE_MEDIAN_ACCURACY = 100_000

INFO_COLUMNS = [
    "protein_id",
    "sequence",
    "molecular_weight_da",
    "theoretical_pi",
    "structure_type",
    "target",
    "assay_notes",
]

#: Developability metric names and their names in the protein master.
METRIC_RENAMES = [
    ("aggregation_score", "agg_score"),
    ("stability_score", "stab_score"),
    ("expression_level_mg_L", "expression_level"),
]


def concentration_stats(value: str = CONC) -> list[Column]:
    """Count of rows, then mean, sample standard deviation, minimum and maximum of values.

    Nulls are ignored by the statistics but counted by ``n_observations``; a NaN makes
    mean, std and max NaN; std is null for a single value.
    """
    v = F.col(value)
    return [
        F.count(F.lit(1)).alias("n_observations"),
        F.avg(v).alias("mean_concentration"),
        F.stddev_samp(v).alias("std_concentration"),
        F.min(v).alias("min_concentration"),
        F.max(v).alias("max_concentration"),
    ]


def pk_stats(measurements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concentration statistics per group of ``keys`` (partial aggregation before the shuffle)."""
    return measurements.groupBy(*keys).agg(*concentration_stats())


def summary_parts(measurements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What some of the rows add to :func:`pk_stats`; :func:`summary_of_parts` puts parts together."""
    values = [F.count(CONC).cast("double").alias("n_values"), F.sum(CONC).alias("total")]
    return measurements.groupBy(*keys).agg(*concentration_stats(), *values)


def summary_of_parts(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`pk_stats` of all rows, from the :func:`summary_parts` of each share of them.

    Squared deviations are added pairwise, which keeps a small spread around a large mean.
    """
    n, std = F.col("n_values"), F.coalesce("std_concentration", F.lit(0.0))
    part = F.struct(n.alias("n"), F.col("mean_concentration").alias("mean"), (std * std * (n - 1)).alias("squares"))

    def add(a: Column, b: Column) -> Column:
        both, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        mean, squares = a["mean"] + apart * b["n"] / both, a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / both
        return F.when(a["n"] == 0, b).otherwise(F.struct(both.alias("n"), mean.alias("mean"), squares.alias("squares")))

    none = F.struct(*[F.lit(0.0).alias(name) for name in ("n", "mean", "squares")])
    grouped = parts.groupBy(*keys).agg(
        F.sum("n_observations").alias("n_observations"),
        (F.sum("total") / F.sum(n)).alias("mean_concentration"),
        F.collect_list(F.when(n > 0, part)).alias("_parts"),  # at most one per share of the rows
        F.min("min_concentration").alias("min_concentration"),
        F.max("max_concentration").alias("max_concentration"),
    )
    spread = F.aggregate("_parts", none, add)
    grouped = grouped.withColumn("_spread", spread)
    # Means of parts are rounded, so equal values need their own case to have no spread at all.
    low, high = F.col("min_concentration"), F.col("max_concentration")
    squares = F.when((low == high) & (F.abs(high) < float("inf")), 0.0).otherwise(F.col("_spread.squares"))
    std = F.when(F.col("_spread.n") > 1, F.sqrt(squares / (F.col("_spread.n") - 1)))
    return grouped.withColumn("std_concentration", std).drop("_parts", "_spread")


def pk_summary(measurements: DataFrame, run_id: int) -> DataFrame:
    """Pharmacokinetic summary per protein, tissue and timepoint, stamped with ``run_id``."""
    return stamp_run(pk_stats(measurements, PK_KEYS), run_id)


def protein_study_stats(measurements: DataFrame) -> DataFrame:
    """Distinct mice, distinct tissues and the overall mean concentration per protein."""
    return measurements.groupBy("protein_id").agg(
        F.count_distinct("mouse_id").alias("n_mice_tested"),
        F.count_distinct("tissue").alias("n_tissues_tested"),
        F.avg(CONC).alias("overall_mean_conc"),
    )


def info_rows(records: DataFrame) -> DataFrame:
    """Protein records without their nested metrics object."""
    return records.select(*INFO_COLUMNS)


def metric_rows(records: DataFrame, metrics_col: str = "developability_metrics") -> DataFrame:
    """One row per non-null metrics object, keyed by its record's ``protein_id``.

    A ``protein_id`` inside the nested object is ignored.
    """
    m = F.col(metrics_col)
    return records.where(m.isNotNull()).select(
        "protein_id", *[m.getField(src).alias(dst) for src, dst in METRIC_RENAMES]
    )


def protein_master_from_parts(
    info: DataFrame, metrics: DataFrame, measurements: DataFrame, run_id: int
) -> DataFrame:
    """Info rows with their metric rows (duplicates multiply) and study statistics.

    Both joins are left joins on ``protein_id``: a null key never matches, an untested
    protein gets null statistics, and measurements of unregistered proteins are dropped.
    The statistics are aggregated before joining, so the second join adds no rows.
    """
    with_metrics = info.join(metrics, "protein_id", "left")
    return stamp_run(with_metrics.join(protein_study_stats(measurements), "protein_id", "left"), run_id)


def protein_master(records: DataFrame, measurements: DataFrame, run_id: int) -> DataFrame:
    """Protein master for one run from staged records and measurements of that run."""
    return protein_master_from_parts(info_rows(records), metric_rows(records), measurements, run_id)


def tissue_exposure_summary(
    measurements: DataFrame, run_id: int, accuracy: int = EXPOSURE_MEDIAN_ACCURACY
) -> DataFrame:
    """Distinct proteins and mice, mean and approximate lower median per tissue and payload.

    The median is an observed value whose rank is within ``n / accuracy`` of ceil(n/2).
    """
    # The sketch gets an aggregation of its own: next to distinct counts, Spark's expanded
    # plan would allocate one sketch per (group, distinct value) pair.
    median_aggs, median = approx_quantile_aggs(CONC, 0.5, accuracy, "median_concentration")
    sketched = measurements.groupBy(*EXPOSURE_KEYS).agg(F.avg(CONC).alias("mean_concentration"), *median_aggs)
    sketched = sketched.select(*EXPOSURE_KEYS, "mean_concentration", median)
    out = null_safe_join(_exposure_counts(measurements), sketched, EXPOSURE_KEYS)
    return stamp_run(
        out.select(*EXPOSURE_KEYS, "n_proteins", "n_mice", "mean_concentration", "median_concentration"), run_id
    )


def _exposure_counts(measurements: DataFrame) -> DataFrame:
    return measurements.groupBy(*EXPOSURE_KEYS).agg(
        F.count_distinct("protein_id").alias("n_proteins"), F.count_distinct("mouse_id").alias("n_mice")
    )


def tissue_exposure_exact(measurements: DataFrame, run_id: int) -> DataFrame:
    """As :func:`tissue_exposure_summary` with the exact lower median (rank ceil(n/2))."""
    agg = measurements.groupBy(*EXPOSURE_KEYS).agg(
        F.count_distinct("protein_id").alias("n_proteins"),
        F.count_distinct("mouse_id").alias("n_mice"),
        F.avg(CONC).alias("mean_concentration"),
    )
    med = value_at_rank(
        measurements, EXPOSURE_KEYS, CONC, lower_median_rank, "_n", "median_concentration"
    ).drop("_n")
    out = null_safe_join(agg, med, EXPOSURE_KEYS)
    return stamp_run(
        out.select(*EXPOSURE_KEYS, "n_proteins", "n_mice", "mean_concentration", "median_concentration"),
        run_id,
    )


__all__ = [
    "concentration_stats",
    "pk_stats",
    "pk_summary",
    "protein_study_stats",
    "info_rows",
    "metric_rows",
    "protein_master",
    "protein_master_from_parts",
    "tissue_exposure_summary",
    "tissue_exposure_exact",
    "helper_columns",
]
