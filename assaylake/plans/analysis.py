"""Analyses over the staged history: sequence similarity, expression model, PK profile clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaylake import tables as T
from assaylake.ml import expression, profiles, sequences
from assaylake.operators.dedupe import latest_measurements
from assaylake.operators.history import flatten_records
from assaylake.plans.reports import latest_records


def near_duplicate_sequences(spark: SparkSession, data_dir: str, max_edits: int = 5) -> DataFrame:
    """Pairs of distinct protein sequences within ``max_edits`` residues of each other."""
    return sequences.near_duplicate_pairs(T.read_table(spark, data_dir, T.PROTEIN_RECORDS), max_edits=max_edits)


def expression_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expression level predicted for every protein's latest record, with held-out error."""
    latest = flatten_records(latest_records(T.read_table(spark, data_dir, T.PROTEIN_RECORDS)))
    return expression.train_and_score(latest)


def pk_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Proteins clustered by the shape of their concentration-time profiles (latest versions)."""
    meas = latest_measurements(T.read_table(spark, data_dir, T.IN_VIVO_MEASUREMENTS))
    return profiles.cluster_profiles(meas, k=k)
