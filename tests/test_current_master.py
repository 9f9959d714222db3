"""The current protein master, for runs in any order, loaded again and interrupted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assaylake.plans import current_master as C

RECORDS = (
    "protein_id string, sequence string, molecular_weight_da double, theoretical_pi double, structure_type string, target string,"
    " assay_notes string, developability_metrics struct<aggregation_score: double, stability_score: double,"
    " expression_level_mg_L: double>, run_id long, doc_name string, position long"
)
MEASURED = "obs_id string, recorded_at long, protein_id string, mouse_id string, tissue string, concentration_ug_ml double, run_id long"


def _record(protein, run):
    return (protein, f"SEQ{run}", 1.0, 2.0, "mab", "T", None, (0.1, 0.2, float(run)), run, "d", 0)


# Made-up deliveries: run 2 moves observation o1 from A to B, run 3 registers C, measured since run 1.
RUNS = {
    1: ([_record("A", 1), _record("B", 1), _record("D", 1)], [("o1", 1, "A", "m1", "liver", 1.0, 1), ("o2", 1, "C", "m2", None, 5.0, 1)]),
    2: ([], [("o1", 2, "B", "m1", "liver", 3.0, 2), ("o3", 2, None, "m9", "lung", 9.0, 2)]),
    3: ([_record("C", 3)], []),
}
WANT = {"A": (None, None, None, 1), "B": (1, 1, 3.0, 2), "C": (1, 0, 5.0, 3), "D": (None, None, None, 1)}


def _add(spark, lake, run):
    records, measured = RUNS[run]
    C.add_rows(spark.createDataFrame(records, RECORDS), spark.createDataFrame(measured, MEASURED), lake, buckets=3)


def _master(spark, lake):
    return {r.protein_id: tuple(r)[-4:] for r in spark.read.parquet(f"{lake}/{C.MASTER}").select(*C.COLUMNS).collect()}


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1, 2)])
def test_any_order_gives_the_same_master(spark, tmp_path, order):
    for run in order:
        _add(spark, str(tmp_path), run)
    assert _master(spark, str(tmp_path)) == WANT


def test_a_run_touches_only_its_proteins(spark, tmp_path):
    lake = str(tmp_path)
    _add(spark, lake, 1)
    before = {r.load for r in spark.read.parquet(f"{lake}/touched_proteins").collect()}
    _add(spark, lake, 2)
    touched = spark.read.parquet(f"{lake}/touched_proteins").where(~F.col("load").isin(list(before)))
    assert {r.protein_id for r in touched.collect()} == {"A", "B", None}


def test_the_next_load_finishes_an_interrupted_one(spark, tmp_path, monkeypatch):
    lake = str(tmp_path)
    _add(spark, lake, 1)
    with monkeypatch.context() as broken:
        broken.setattr(C.merge, "put_rows", lambda *a: (_ for _ in ()).throw(OSError("made-up failure")))
        with pytest.raises(OSError):
            _add(spark, lake, 2)
    _add(spark, lake, 3)
    assert _master(spark, lake) == WANT


def test_a_small_run_leaves_the_stored_observations_alone(spark, tmp_path):
    lake, stored = str(tmp_path), tmp_path / "latest_observations"
    records = spark.createDataFrame([_record(p, 1) for p in "AB"], RECORDS)
    first = [(f"o{i}", 1, "AB"[i % 2], f"m{i}", "liver", 1.0, 1) for i in range(20)]
    C.add_rows(records, spark.createDataFrame(first, MEASURED), lake, buckets=2)
    before = sorted(p.name for p in stored.rglob("*.parquet"))
    moved = spark.createDataFrame([("o0", 2, "B", "m0", "liver", 1.0, 2)], MEASURED)
    C.add_rows(records.limit(0), moved, lake, buckets=2)
    assert sorted(p.name for p in stored.rglob("*.parquet")) == before
    assert {protein: row[0] for protein, row in _master(spark, lake).items()} == {"A": 9, "B": 11}
