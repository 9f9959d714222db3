"""Clusters of proteins by the shape of their concentration-over-time profiles across tissues.

A protein's profile holds, for each tissue and time bin (bins double in width: 0 h, 1-2 h,
3-6 h, ...), the mean log concentration of its valid measurements, divided by the profile's
highest value so only the shape remains; bins without data are zero. K-means iterates until
the centres move less than ``tol``.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.numbers import is_infinite, valid_non_negative
from assaylake.functions.text import normalize_label
from assaylake.operators.ordering import materialize


def profiles(measurements: DataFrame) -> DataFrame:
    """(protein_id, n_measurements, profile) of every protein with a valid (finite, not negative) measurement.

    ``profile`` has one value for each tissue and time bin that occur, in order of both.
    """
    c = F.col("concentration_ug_ml")
    time_bin = F.floor(F.log2(F.col("timepoint").cast("double") + 1)).cast("int")
    rows = measurements.where(
        F.col("protein_id").isNotNull() & (F.col("timepoint") >= 0) & valid_non_negative(c) & ~is_infinite(c)
    ).select(
        "protein_id", F.coalesce(normalize_label("tissue"), F.lit("")).alias("tissue"), time_bin.alias("bin"), F.log1p(c).alias("y")
    )
    means = materialize(rows.groupBy("protein_id", "tissue", "bin").agg(F.avg("y").alias("y"), F.count(F.lit(1)).alias("n")))
    # One row per tissue and bin, whatever the number of proteins.
    slots = means.select("tissue", "bin").distinct().withColumn("slot", F.row_number().over(Window.orderBy("tissue", "bin")))
    n_slots = slots.count()
    per_protein = means.join(slots, ["tissue", "bin"]).groupBy("protein_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "y"))).alias("values"),  # at most one entry per slot
        F.sum("n").alias("n_measurements"),
        F.max("y").alias("peak"),
    )
    shape = F.transform(
        F.sequence(F.lit(1), F.lit(max(n_slots, 1))),
        lambda slot: F.when(F.col("peak") > 0, F.coalesce(F.try_element_at("values", slot), F.lit(0.0)) / F.col("peak")).otherwise(0.0),
    )
    return per_protein.select("protein_id", "n_measurements", shape.alias("profile"))


def cluster_profiles(measurements: DataFrame, k: int = 4, tol: float = 1e-4, seed: int = 3) -> DataFrame:
    """Each profiled protein with its cluster and distance to the cluster centre."""
    # k-means passes over the profiles once per iteration; compute them once.
    prof = materialize(profiles(measurements)).withColumn("features", array_to_vector("profile"))
    n = prof.count()
    if n == 0:
        return prof.select("protein_id", F.lit(None).cast("int").alias("cluster"), "n_measurements", "profile", F.lit(None).cast("double").alias("distance"))
    kmeans = KMeans(k=min(k, n), maxIter=50, tol=tol, seed=seed, featuresCol="features", predictionCol="cluster")
    model = kmeans.fit(prof)
    while model.summary.numIter >= kmeans.getMaxIter():  # not settled yet
        kmeans.setMaxIter(4 * kmeans.getMaxIter())
        model = kmeans.fit(prof)
    centers = [(i, [float(x) for x in center]) for i, center in enumerate(model.clusterCenters())]
    table = measurements.sparkSession.createDataFrame(centers, "cluster int, center array<double>")
    out = model.transform(prof).join(F.broadcast(table), "cluster")  # k rows
    squares = F.zip_with("profile", "center", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return out.select("protein_id", F.col("cluster").cast("int"), "n_measurements", "profile", distance.alias("distance"))
