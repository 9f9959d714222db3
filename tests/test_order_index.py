"""The file-order index on more rows than one shuffle partition's sample covers."""

from __future__ import annotations

from pyspark.sql import functions as F

from assaylake.operators.ordering import global_index


def test_written_rows_keep_every_index_once(spark, tmp_path):
    n = 1_000_000
    rows = spark.range(n, numPartitions=16).select(
        F.concat(F.lit("f"), F.pmod(F.xxhash64("id"), F.lit(7))).alias("file_name"), F.col("id").alias("line_no"), F.md5(F.col("id").cast("string")).alias("text")
    )
    path = str(tmp_path / "indexed")
    global_index(rows, ["file_name", "line_no"]).write.parquet(path)
    found = spark.read.parquet(path).agg(F.count("text"), F.count_distinct("index"), F.min("index"), F.max("index")).first()
    assert tuple(found) == (n, n, 0, n - 1)
