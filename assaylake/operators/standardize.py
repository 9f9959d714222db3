"""Typed, comparable views of staged rows: parsed dates, normalized labels, invalid numbers nulled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.dates import parse_calendar_date
from assaylake.functions.numbers import finite_or_null, non_negative_or_null
from assaylake.functions.text import normalize_label, normalize_trimmed


def standardize_measurements(measurements: DataFrame) -> DataFrame:
    """Sample date parsed, tissue and payload normalized, negative/NaN numbers as null."""
    tp = F.col("timepoint")
    return measurements.select(
        "obs_id",
        "protein_id",
        "mouse_id",
        parse_calendar_date("date").alias("sample_date"),
        normalize_label("tissue").alias("tissue_norm"),
        normalize_trimmed("payload").alias("payload_norm"),
        F.when(tp >= 0, tp).alias("timepoint_h"),
        non_negative_or_null("concentration_ug_ml").alias("concentration"),
        "run_id",
        "recorded_at",
    )


def standardize_bindings(bindings: DataFrame) -> DataFrame:
    """Experiment date parsed, buffer normalized, non-finite affinities as null."""
    return bindings.select(
        "run_id",
        "file_name",
        "line_no",
        "protein_id",
        parse_calendar_date("experiment_date").alias("experiment_day"),
        "association_rate",
        "disassociation_rate",
        finite_or_null("affinity").alias("affinity"),
        "experiment_temp",
        normalize_label("buffer_conditions").alias("buffer_norm"),
        "batch",
    )
