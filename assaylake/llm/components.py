"""Connected components of a graph given as an edge table.

Every round replaces the edges by stars around ever smaller nodes ("large star" links a
node's larger neighbours to its smallest one, "small star" does so for its smaller
neighbours). The edges stay on the executors; only their number and a checksum reach the
driver, to tell when nothing changes any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.ordering import materialize


def _towards_smallest(links: DataFrame) -> DataFrame:
    """For every ``node`` the smallest of itself and its ``other`` ends."""
    return links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    linked = both.join(_towards_smallest(both), "node").where(F.col("other") > F.col("node"))
    return linked.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = _towards_smallest(down)
    linked = down.join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    own = least.select(F.col("node").alias("high"), F.col("least").alias("low"))
    return linked.unionByName(own).where(F.col("high") > F.col("low")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with an edge.

    ``left`` and ``right`` are the columns of ``edges`` that hold the two ends, of one
    orderable type. Self-links and repeated edges change nothing; edges with a null end are
    ignored; an empty table gives an empty one. A node that is its own component's smallest
    is listed too.
    """
    stars = edges.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"), left, right)
    stars = materialize(
        stars.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .select("high", "low")
        .distinct()
    )
    state = None
    while True:
        seen = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if tuple(seen) == state or not seen[0]:
            break
        state = tuple(seen)
        stars = materialize(_small_star(_large_star(stars)))
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
