"""Order statistics without funnelling a group into one task.

Both operators range-partition rows on their order columns and sort each partition, so a
hot key spreads over many partitions and no task holds more than its share.

``global_index`` numbers rows 0..n-1 in a total order: the only data gathered in one place
is one row per partition (its size), which is what makes the offsets broadcast safe at
any scale.

``value_at_rank`` finds the k-th smallest value of every group from the group's segments
(one per partition it spans) and picks that one row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.tables import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def global_index(df: DataFrame, order_cols: Sequence[str | Column], index_col: str = "index") -> DataFrame:
    """Add ``index_col``: the zero-based position of each row in ascending ``order_cols``.

    Ties receive distinct consecutive positions. Nulls sort first, NaN above every number.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The numbers are stored first: sizes and rows would otherwise come from two shuffles,
    # which may deal the rows to partitions differently.
    tagged = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id())).select(
        "*",
        F.shiftright("_mid", _POS_BITS).alias("_pid"),
        (F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))).alias("_pos"),
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: bounded by the partition count, never by the data.
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, F.col("_off") + F.col("_pos"))
        .drop("_mid", "_pid", "_pos", "_off")
    )


def value_at_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    rank: Callable[[Column], Column],
    count_col: str = "n_values",
    out_col: str = "value_at_rank",
    materialized: bool = False,
) -> DataFrame:
    """Per group of ``keys``: the count of non-null ``value`` and the value at 1-based rank
    ``rank(n)`` in ascending order (NaN above every number).

    Rows are range-partitioned on (keys, value) and sorted, so a group occupies a run of
    consecutive partitions, however large it is. One small aggregation gives each group's
    segment per partition (first position, size); cumulative segment sizes locate the
    partition and position of the wanted rank, and that single row is picked.

    Groups without a non-null value are absent; join null-safe on ``keys`` to keep them.
    The input is materialized first unless ``materialized`` says the caller has done so.
    """
    vals = df.select(*keys, value).where(F.col(value).isNotNull())
    if not materialized:
        vals = materialize(vals)
    order = [F.col(c) for c in (*keys, value)]
    # Stored for the same reason as in ``global_index``.
    tagged = materialize(
        vals.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .select(
            *keys,
            F.col(value).alias(out_col),
            F.shiftright("_mid", _POS_BITS).alias("_pid"),
            F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("_pos"),
        )
    )
    segments = tagged.groupBy("_pid", *keys).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).withColumn(
        count_col, F.sum("_n").over(Window.partitionBy(*keys))
    )
    k = rank(F.col(count_col))
    targets = segments.where((k > F.col("_before")) & (k <= F.col("_before") + F.col("_n"))).select(
        *keys, count_col, "_pid", (F.col("_start") + k - F.col("_before") - 1).alias("_pos")
    )
    picked = tagged.select("_pid", "_pos", out_col)
    return targets.join(picked, ["_pid", "_pos"]).drop("_pid", "_pos")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The result's lineage starts at those files, so a lost executor re-reads them instead
    of recomputing the plan, and a projection feeding several passes (range sampling,
    the range shuffle, the offset count) is computed once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def lower_median_rank(n: Column) -> Column:
    """Rank ceil(n / 2): the lower median, so {10, 15} gives 10."""
    return F.ceil(n / F.lit(2)).cast("long")


def quantile_rank(q: float) -> Callable[[Column], Column]:
    """Rank ceil(q * n), at least 1."""
    return lambda n: F.greatest(F.ceil(n * F.lit(q)).cast("long"), F.lit(1).cast("long"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null matches null, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
