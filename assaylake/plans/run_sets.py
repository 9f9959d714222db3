"""Exposure over any set of runs, from one small summary per run.

Distinct mice and medians of several runs don't follow from those of each run, and reading all
measurements for every question is dear. So each run leaves mergeable sketches: one counts
distinct mice however often they come back, the other holds the distribution of concentrations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import tables as T
from assaylake.operators.marts import CONC, EXPOSURE_KEYS
from assaylake.sinks import tables as sink

#: Accuracy of the two sketches: about 0.6 % of the mice, and 0.2 % of the ranks.
MICE_BITS = 14
RANKS_K = 1600
SUMMARIES = "run_exposure_summaries"


def summarize_runs(measurements: DataFrame) -> DataFrame:
    """One row per run, tissue and payload (as stored), with its row counts and sketches."""
    value = F.when(~F.isnan(CONC), F.col(CONC))
    return measurements.groupBy("run_id", *EXPOSURE_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(value).alias("n_valid"),
        F.count("mouse_id").alias("n_named"),
        F.hll_sketch_agg("mouse_id", MICE_BITS).alias("mice"),
        F.kll_sketch_agg_double(value, RANKS_K).alias("concentrations"),
    )


def store_summaries(measurements: DataFrame, path: str) -> int:
    """Write the summaries of the runs in ``measurements``, replacing those of the same runs only."""
    return sink.replace_partitions(summarize_runs(measurements), path, ["run_id"])


def exposure_of(summaries: DataFrame, sets: DataFrame) -> DataFrame:
    """Exposure per tissue and payload for every set of runs.

    ``sets`` has one row per ``set_id`` and ``run_id`` in it. ``approx_n_mice`` is 0 only without
    a mouse; ``approx_median`` is an observed concentration, null when there is no valid one.
    """
    merged = (
        summaries.join(sets, "run_id")
        .groupBy("set_id", *EXPOSURE_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_valid").alias("n_valid"),
            F.sum("n_named").alias("n_named"),
            F.hll_union_agg("mice").alias("mice"),
            F.kll_merge_agg_double("concentrations").alias("concentrations"),
        )
    )
    mice = F.when(F.col("n_named") > 0, F.greatest(F.hll_sketch_estimate("mice"), F.lit(1))).otherwise(0)
    median = F.when(F.col("n_valid") > 0, F.kll_sketch_get_quantile_double("concentrations", F.lit(0.5)))
    return merged.select(
        "set_id", *EXPOSURE_KEYS, "n_rows", "n_valid", mice.cast("long").alias("approx_n_mice"), median.alias("approx_median")
    )


def exposure_for_run_sets(spark: SparkSession, data_dir: str, runs_back: int = 12, lake: str | None = None) -> DataFrame:
    """For every run, the exposure over it and the runs before it, ``runs_back`` run ids in all."""
    path = f"{T.job_lake(spark, 'exposure_for_run_sets', lake)}/{SUMMARIES}"
    store_summaries(T.read_table(spark, data_dir, T.IN_VIVO_MEASUREMENTS), path)
    summaries = sink.read(spark, path).withColumn("run_id", F.col("run_id").cast("long"))
    runs = summaries.select(F.col("run_id").alias("set_id")).distinct()
    within = F.explode(F.sequence(F.col("set_id") - (runs_back - 1), F.col("set_id")))
    return exposure_of(summaries, runs.select("set_id", within.alias("run_id"))).withColumnRenamed("set_id", "last_run_id")
