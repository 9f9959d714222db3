"""Shortlists against brute force, and runs withdrawn from tables built on them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from assaylake.plans import withdrawal


def test_falling_back_reads_wide_rows_without_sorting_them_all(spark, tmp_path, capsys):
    row = F.struct(F.col("id").alias("obs_id"), F.lit(2).alias("run_id"), F.lit(9).alias("recorded_at"), F.hex("id").alias("text"))
    spark.range(20_000).select(row.alias("r")).select("r.*").write.parquet(f"{tmp_path}/current")
    current = spark.read.parquet(f"{tmp_path}/current")
    earlier = current.where("obs_id < 3").select("obs_id", F.lit(1).alias("run_id"), F.explode(F.array(F.lit(5), F.lit(7))).alias("recorded_at"), "text")
    current.unionByName(earlier).write.parquet(f"{tmp_path}/all")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the withdrawn keys take
    try:
        left = withdrawal.fall_back(current, spark.read.parquet(f"{tmp_path}/all"), "obs_id", ["recorded_at"], 2)
        assert sorted(map(tuple, left.collect())) == [(i, 1, 7, str(i)) for i in range(3)]
        capsys.readouterr()
        left.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
