"""Clustering vectors around centroids, with bounds that spare most distance computations.

Vectors are turned into integers first, so distances are exact and ties are real ties. Every
vector keeps the distance to its own centroid and a lower bound of the distance to all others.
When centroids move, that bound must be loosened. The full drift of a centroid would do, but
the vectors of a cluster lie in a sphere, and seen from there a centroid rarely comes nearer by
all of its drift: ``loosening`` works out how much in the plane through the sphere's centre and
the centroid's two places. Vectors whose own centroid is then surely the nearest keep it; only
the others are held against every centroid.

Each round is one pass over the vectors. The driver sees one row per cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.ordering import materialize

#: Largest size of a scaled component; beyond it squared distances would not fit a long.
MAX_COMPONENT = 1 << 26
#: Integers up to this size give exact distances in double precision.
_EXACT_IN_DOUBLE = 1 << 21
#: Room for rounding when bounds are compared.
_SLACK = 1e-9

_STATE = "vec_id long, components array<int>, cluster int, distance long, others double"
_RESULT = (
    "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to integer centroids, one column per centroid."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) <= _EXACT_IN_DOUBLE:
        x, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((x**2).sum(1)[:, None] - 2 * (x @ c.T) + (c**2).sum(1)).astype(np.int64)
    return np.stack([((vectors - centroid) ** 2).sum(1) for centroid in centroids], axis=1)


def loosening(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per cluster, how much nearer any other centroid can have come to a vector of it.

    ``before`` and ``after`` are the centroids' places, ``radius`` the largest distance of a
    cluster's vectors from its place before. With m halfway between a centroid's two places,
    it comes nearer to x by at most its drift times the cosine of the angle at m between x
    and the drift. The sphere is seen from m under an angle that narrows the one to its centre.
    """
    drift = after - before
    size = np.linalg.norm(drift, axis=1)
    from_middle = before[:, None, :] - (before + after)[None, :, :] / 2  # cluster, moved centroid
    away = np.linalg.norm(from_middle, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        towards = np.einsum("ijd,jd->ij", from_middle, drift) / (away * size)
        half_width = np.arcsin(np.minimum(radius[:, None] / away, 1))
    angle = np.arccos(np.clip(towards, -1, 1)) - half_width
    nearer = size * np.clip(np.cos(np.clip(angle, 0, np.pi)), 0, 1)
    nearer = np.where(radius[:, None] >= away, size, nearer)  # m lies inside the sphere
    nearer = np.where(size > 0, nearer, 0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(1)


def _assign(state: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None) -> DataFrame:
    """Give every vector its nearest centroid; without ``loosened`` all distances are computed."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch["components"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            if loosened is None:
                cluster, distance = np.zeros(len(vectors), dtype=np.int32), np.zeros(len(vectors), dtype=np.int64)
                others, open_ = np.zeros(len(vectors)), np.ones(len(vectors), dtype=bool)
            else:
                cluster = batch["cluster"].to_numpy().copy()
                others = batch["others"].to_numpy() - loosened[cluster]
                distance = ((vectors - centroids[cluster]) ** 2).sum(1)
                open_ = np.sqrt(distance) * (1 + _SLACK) >= others * (1 - _SLACK)
            if open_.any():
                every = squared_distances(vectors[open_], centroids)
                nearest = every.argmin(1)
                row = np.arange(len(every))
                cluster[open_], distance[open_] = nearest, every[row, nearest]
                every[row, nearest] = np.iinfo(np.int64).max
                others[open_] = np.sqrt(every.min(1))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["components"], pa.array(cluster, pa.int32()), pa.array(distance), pa.array(others)],
                names=["vec_id", "components", "cluster", "distance", "others"],
            )

    return state.mapInArrow(assign, _STATE)


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centroids' next places and the radius of every cluster around its present one."""
    sums = [F.sum(F.get("components", F.lit(i)).cast("long")) for i in range(centroids.shape[1])]
    rows = state.groupBy("cluster").agg(F.count(F.lit(1)), F.max("distance"), *sums).collect()  # one per cluster
    after, radius = centroids.copy(), np.zeros(len(centroids))
    for cluster, count, farthest, *total in rows:
        after[cluster] = [x // count for x in total]
        radius[cluster] = np.sqrt(farthest) * (1 + _SLACK)
    return after, radius


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors of ``dims`` components by ``rounds`` of assigning and moving centroids.

    Every component x becomes floor(``scale`` * x). The first centroids are the ``clusters``
    vectors whose ids, behind ``seed`` and a colon, have the smallest SHA-256 hashes. Ties go
    to the centroid with the smaller number; a moved centroid is the floor of its vectors'
    mean, and one without vectors stays where it is.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (summed over the cluster and over all; null beyond the range of a long) and
    ``centroid_sha256``. Vectors that are null, of another length, or hold a component that is
    null, not finite or scaled beyond ``MAX_COMPONENT`` take no part. With fewer vectors than
    ``clusters`` each begins a cluster; repeated rows and null ids come back as given (a null id
    begins a cluster last); an empty table gives an empty one. Other columns are ignored.
    """
    spark = vectors.sparkSession
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    fits = lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MAX_COMPONENT, F.lit(False))
    kept = vectors.where((F.size(vector_col) == dims) & F.forall(vector_col, fits))
    points = materialize(kept.select(F.col(id_col).cast("long").alias("vec_id"), scaled.cast("array<int>").alias("components")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "components").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], _RESULT)
    centroids = np.array([row.components for row in first], dtype=np.int64)
    state, loosened = points, None
    for _ in range(rounds):
        state = materialize(_assign(state, centroids, loosened))
        after, radius = _moved(state, centroids)
        loosened = loosening(centroids.astype(float), after.astype(float), radius) * (1 + _SLACK) + _SLACK
        centroids = after
    state = materialize(_assign(state, centroids, loosened).drop("components", "others"))
    inertia = dict(state.groupBy("cluster").agg(F.try_sum("distance")).collect())
    parts = list(inertia.values())
    total = None if None in parts or sum(parts) >= 1 << 63 else sum(parts)
    written = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(cluster, own, total, written[cluster]) for cluster, own in inertia.items()]
    named = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    joined = state.join(F.broadcast(named), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
