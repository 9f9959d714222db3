"""Checks of delivered tables, and loads straight from storage."""

from __future__ import annotations

import pytest

from assaylake.operators import validation as V


def test_names_and_kinds_are_checked(spark):
    df = spark.createDataFrame([("Q7", 2, 1.5)], "sample string, dose int, level double")
    V.require(df, {"level": V.NUMBER, "dose": V.NUMBER, "sample": V.TEXT}, "levels")
    assert V.schema_faults(df.schema, {"Dose": V.NUMBER, "sample": V.TIME}) == ["no column Dose", "sample holds string, not time"]
    with pytest.raises(V.UnlikeSchemaError, match="levels: no column batch"):
        V.require(df, {"batch": V.TEXT}, "levels")
    with pytest.raises(V.EmptyFrameError, match="levels has no rows"):
        V.require(df.limit(0), {"batch": V.TEXT}, "levels")  # empty first, whatever it lacks


def test_clean_table_leaves_the_source(spark, tmp_path):
    from assaylake.plans.curation import clean_table
    from assaylake.sinks.tables import SameTableError

    src = str(tmp_path / "bindings")
    spark.createDataFrame([(4.0,), (6.0,), (None,)], "affinity double").write.parquet(src)
    assert clean_table(spark, src, "affinity", str(tmp_path / "cleaned")) == 1
    assert spark.read.parquet(src).count() == 3
    with pytest.raises(SameTableError):
        clean_table(spark, src, "affinity", src)
