"""Exposure reports for dosed mice: by dosing cohort, and pharmacokinetic parameters.

Both read each observation's latest version. The statements below say in SQL what the jobs
return; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake import tables as T
from assaylake.functions.numbers import finite_or_null
from assaylake.functions.text import normalize_label
from assaylake.operators.dedupe import latest_measurements, latest_per_key
from assaylake.operators.ordering import null_safe_join

MOUSE_DOSES = "mouse_doses"
CONC = "concentration_ug_ml"
PROFILE_KEYS = ["protein_id", "payload", "tissue_norm"]


def _valid(column: str) -> Column:
    """The value when it is finite and at least 0, else null."""
    value = finite_or_null(column)
    return F.when(value >= 0, value)


def pk_exposure_by_dose_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentrations per payload, timepoint and dosing cohort, as measured and per unit of dose."""
    doses = T.read_table(spark, data_dir, MOUSE_DOSES).where(F.col("mouse_id").isNotNull())
    current = latest_per_key(doses, ["mouse_id"], [F.col("recorded_at").desc(), F.col("dose_id").desc()])
    dosed = current.select("mouse_id", normalize_label("cohort").alias("cohort"), finite_or_null("dose_mg_kg").alias("dose"))
    latest = latest_measurements(T.read_table(spark, data_dir, T.IN_VIVO_MEASUREMENTS))
    rows = latest.select("payload", "timepoint", "mouse_id", _valid(CONC).alias("c")).join(dosed, "mouse_id", "left")
    return rows.groupBy("payload", "timepoint", "cohort").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.count_distinct("mouse_id").alias("n_mice"),
        F.count("c").alias("n_valid"),
        F.avg("c").alias("mean_concentration"),
        F.stddev_samp("c").alias("std_concentration"),
        F.min("c").alias("min_concentration"),
        F.max("c").alias("max_concentration"),
        F.avg(F.when(F.col("dose") > 0, F.col("c") / F.col("dose"))).alias("mean_per_dose"),
    )


def pk_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak, its time, area under the curve, half-life and tissue-to-plasma ratio per profile.

    A profile is the mean concentration at each timepoint; it has one row per timepoint, so
    the windows over it stay small however often a protein is measured.
    """
    latest = latest_measurements(T.read_table(spark, data_dir, T.IN_VIVO_MEASUREMENTS)).where(F.col("timepoint") >= 0)
    rows = latest.select("protein_id", "payload", normalize_label("tissue").alias("tissue_norm"), "timepoint", _valid(CONC).alias("c"))
    profile = rows.where(F.col("c").isNotNull()).groupBy(*PROFILE_KEYS, "timepoint").agg(F.avg("c").alias("c"))
    group = Window.partitionBy(*PROFILE_KEYS)
    in_time = group.orderBy("timepoint")
    points = profile.select(
        "*",
        ((F.col("timepoint") - F.lag("timepoint").over(in_time)) * (F.col("c") + F.lag("c").over(in_time)) / 2).alias("area"),
        F.max("c").over(group).alias("peak"),
        F.row_number().over(group.orderBy(F.col("timepoint").desc())).alias("from_last"),
    )
    tail = F.col("from_last") <= 3
    slope = F.regr_slope(F.when(tail & (F.col("c") > 0), F.log("c")), F.col("timepoint").cast("double"))
    found = points.groupBy(*PROFILE_KEYS).agg(
        F.count(F.lit(1)).alias("n_timepoints"),
        F.max("c").alias("c_max"),
        F.min(F.when(F.col("c") >= F.col("peak") * (1 - 1e-9), F.col("timepoint"))).alias("t_max"),
        F.sum("area").alias("auc"),
        F.when(F.count_if(tail & (F.col("c") > 0)) == 3, slope).alias("slope"),
    )
    plasma = found.where("tissue_norm = 'plasma' AND auc > 0").select("protein_id", "payload", F.col("auc").alias("plasma_auc"))
    half_life = F.when(F.col("slope") <= -1e-9, F.log(F.lit(2.0)) / -F.col("slope"))
    return null_safe_join(found, plasma, ["protein_id", "payload"]).select(
        *PROFILE_KEYS, "n_timepoints", "c_max", "t_max", "auc", half_life.alias("half_life_h"),
        (F.col("auc") / F.col("plasma_auc")).alias("auc_to_plasma"),
    )


PK_EXPOSURE_BY_DOSE_GROUP = """
WITH latest AS (
    SELECT *, CASE WHEN isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0 THEN concentration_ug_ml END AS c
    FROM in_vivo_measurements QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY recorded_at DESC) = 1
), doses AS (
    SELECT mouse_id, nullif(lower(trim(cohort, ' ' || chr(9) || chr(10) || chr(13) || chr(160))), '') AS cohort,
        CASE WHEN isfinite(dose_mg_kg) AND dose_mg_kg > 0 THEN dose_mg_kg END AS dose
    FROM mouse_doses WHERE mouse_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mouse_id ORDER BY recorded_at DESC, dose_id DESC) = 1
)
SELECT payload, timepoint, cohort, count(*), count(DISTINCT latest.mouse_id), count(c), avg(c),
    CASE WHEN count(c) > 1 THEN stddev_samp(c) END, min(c), max(c), avg(c / dose)
FROM latest LEFT JOIN doses USING (mouse_id) GROUP BY payload, timepoint, cohort
"""

PK_PARAMETERS = """
WITH latest AS (
    SELECT * FROM in_vivo_measurements QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY recorded_at DESC) = 1
), profile AS (
    SELECT protein_id, payload, nullif(lower(trim(tissue, ' ' || chr(9) || chr(10) || chr(13) || chr(160))), '') AS tissue_norm,
        timepoint, avg(concentration_ug_ml) AS c
    FROM latest WHERE timepoint >= 0 AND isfinite(concentration_ug_ml) AND concentration_ug_ml >= 0 GROUP BY ALL
), points AS (
    SELECT *, (timepoint - lag(timepoint) OVER t) * (c + lag(c) OVER t) / 2 AS area, max(c) OVER g AS peak,
        row_number() OVER (PARTITION BY protein_id, payload, tissue_norm ORDER BY timepoint DESC) AS from_last
    FROM profile
    WINDOW g AS (PARTITION BY protein_id, payload, tissue_norm),
        t AS (PARTITION BY protein_id, payload, tissue_norm ORDER BY timepoint)
), found AS (
    SELECT protein_id, payload, tissue_norm, count(*) AS n, max(c) AS c_max,
        min(timepoint) FILTER (c >= peak * (1 - 1e-9)) AS t_max, sum(area) AS auc,
        CASE WHEN count(*) FILTER (from_last <= 3 AND c > 0) = 3
            THEN regr_slope(CASE WHEN c > 0 THEN ln(c) END, timepoint) FILTER (from_last <= 3) END AS slope
    FROM points GROUP BY ALL
)
SELECT f.protein_id, f.payload, f.tissue_norm, f.n, f.c_max, f.t_max, f.auc,
    CASE WHEN f.slope <= -1e-9 THEN ln(2) / -f.slope END, f.auc / p.auc
FROM found f LEFT JOIN found p ON f.protein_id IS NOT DISTINCT FROM p.protein_id
    AND f.payload IS NOT DISTINCT FROM p.payload AND p.tissue_norm = 'plasma' AND p.auc > 0
"""
