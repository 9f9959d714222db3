"""Mart semantics on small made-up inputs: statistics, joins, NaN and null rules."""

from __future__ import annotations

import math
import random

import pytest

from assaylake.operators import marts as M
from assaylake.operators.ordering import global_index, lower_median_rank, value_at_rank

MEAS_SCHEMA = "molecule string, mouse_id string, date string, tissue string, timepoint bigint, protein_id string, payload string, concentration_ug_ml double"
MEAS = [
    ("AB7-X", "m-10", "02/03/2026", "kidney", 6, "AB7", "X", 2.0),
    ("AB7-X", "m-11", "02/03/2026", "kidney", 6, "AB7", "X", 5.0),
    ("CD9-Y", "m-10", "02/04/2026", "brain", 12, "CD9", "Y", 0.5),
    ("CD9-Y", "m-12", "02/04/2026", "brain", 12, "CD9", "Y", 1.5),
]
NAN = float("nan")


@pytest.fixture(scope="module")
def meas(spark):
    return spark.createDataFrame(MEAS, MEAS_SCHEMA)


def _records(spark):
    m = lambda a, s, e: {"aggregation_score": a, "stability_score": s, "expression_level_mg_L": e, "protein_id": None}
    rows = [
        ("AB7", "MKV", 14000.0, 8.1, "nanobody", "EGFR", m(0.12, 0.71, 95.0), None),
        ("CD9", "QVQ", 51000.0, 4.9, "IgG", "TROP2", m(0.44, 0.52, 61.0), None),
        ("EF3", "DIQ", 26500.0, 9.3, "minibinder", "MSLN", m(0.05, 0.93, 140.0), None),
    ]
    schema = (
        "protein_id string, sequence string, molecular_weight_da double, theoretical_pi double, structure_type string, "
        "target string, developability_metrics struct<aggregation_score:double,stability_score:double,"
        "expression_level_mg_L:double,protein_id:string>, assay_notes string"
    )
    return spark.createDataFrame(rows, schema)


def test_pk_summary_fixture(meas):
    rows = {r.protein_id: r for r in M.pk_summary(meas, 7).collect()}
    r = rows["AB7"]
    assert (r.tissue, r.timepoint, r.n_observations) == ("kidney", 6, 2)
    assert r.mean_concentration == pytest.approx(3.5)
    assert r.std_concentration == pytest.approx(2.121320, abs=1e-6)
    assert (r.min_concentration, r.max_concentration, r.run_id) == (2.0, 5.0, 7)
    assert rows["CD9"].std_concentration == pytest.approx(0.707107, abs=1e-6)


def test_pk_summary_null_nan_and_single_rules(spark):
    rows = [
        ("P", "t", 1, 1.0), ("P", "t", 1, NAN), ("P", "t", 1, 3.0),  # NaN makes mean/std/max NaN, min stays
        ("Q", "t", 1, NAN), ("Q", "t", 1, NAN),  # all NaN: min NaN too
        ("R", "t", 1, 4.0),  # single value: std null
        ("S", "t", 1, None), ("S", "t", 1, None),  # all null: counted, statistics null
        (None, None, None, 2.0),  # null keys form a group
    ]
    df = spark.createDataFrame(rows, "protein_id string, tissue string, timepoint bigint, concentration_ug_ml double")
    out = {r.protein_id: r for r in M.pk_stats(df, M.PK_KEYS).collect()}
    p = out["P"]
    assert math.isnan(p.mean_concentration) and math.isnan(p.std_concentration) and math.isnan(p.max_concentration)
    assert p.min_concentration == 1.0 and p.n_observations == 3
    assert math.isnan(out["Q"].min_concentration)
    assert out["R"].std_concentration is None
    s = out["S"]
    assert s.n_observations == 2 and s.mean_concentration is None and s.min_concentration is None
    assert out[None].n_observations == 1


def test_protein_master_fixture(spark, meas):
    rows = {r.protein_id: r for r in M.protein_master(_records(spark), meas, 9).collect()}
    assert (rows["AB7"].agg_score, rows["AB7"].stab_score, rows["AB7"].expression_level) == (0.12, 0.71, 95.0)
    assert (rows["AB7"].n_mice_tested, rows["AB7"].n_tissues_tested) == (2, 1)
    assert rows["AB7"].overall_mean_conc == pytest.approx(3.5)
    assert rows["EF3"].n_mice_tested is None and rows["EF3"].overall_mean_conc is None
    assert {r.run_id for r in rows.values()} == {9}


def test_protein_master_duplicates_multiply(spark, meas):
    recs = _records(spark)
    doubled = recs.unionByName(recs.where("protein_id = 'CD9'"))
    rows = M.protein_master(doubled, meas, 1).where("protein_id = 'CD9'").collect()
    assert len(rows) == 4  # two info rows times two metric rows


def test_tissue_exposure(meas):
    rows = {(r.tissue, r.payload): r for r in M.tissue_exposure_summary(meas, 3).collect()}
    assert (rows[("kidney", "X")].n_proteins, rows[("kidney", "X")].n_mice) == (1, 2)
    medians = {("kidney", "X"): 2.0, ("brain", "Y"): 0.5}
    assert {key: r.median_concentration for key, r in rows.items()} == medians
    exact = {(r.tissue, r.payload): r.median_concentration for r in M.tissue_exposure_exact(meas, 3).collect()}
    assert exact == medians


def test_exposure_groups_by_tissue_and_payload(spark):
    rows = [("kidney", "X", "A", "m1", 7.0), ("kidney", "X", "B", "m1", 3.0), ("kidney", "X", "B", "m2", 4.0), ("kidney", "Y", "A", "m3", 8.0), ("skin", "X", "A", "m1", 1.0)]
    df = spark.createDataFrame(rows, "tissue string, payload string, protein_id string, mouse_id string, concentration_ug_ml double")
    out = {(r.tissue, r.payload): (r.n_proteins, r.n_mice, r.median_concentration) for r in M.tissue_exposure_exact(df, 1).collect()}
    assert out == {("kidney", "X"): (2, 2, 4.0), ("kidney", "Y"): (1, 1, 8.0), ("skin", "X"): (1, 1, 1.0)}


def _brute_lower_median(values):
    vals = sorted(values, key=lambda v: (math.isnan(v), v))
    return vals[math.ceil(len(vals) / 2) - 1]


def test_value_at_rank_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 == 0 else f"g{rnd.randrange(40)}"  # one group holds a third of the rows
        v = rnd.choice([None, NAN, rnd.uniform(-5, 100), float(rnd.randrange(5))])
        rows.append((g, v))
    rows.append((None, 1.0))
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: (r.n_values, r.value_at_rank) for r in value_at_rank(df, ["g"], "v", lower_median_rank).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    want = {g: (len(vs), _brute_lower_median(vs)) for g, vs in groups.items()}
    assert set(got) == set(want)
    for g in want:
        assert got[g][0] == want[g][0]
        a, b = got[g][1], want[g][1]
        assert (math.isnan(a) and math.isnan(b)) or a == b


def test_global_index_is_dense_and_ordered(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randrange(1000)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "f string, n bigint").repartition(5)
    got = [(r.f, r.n) for r in sorted(global_index(df, ["f", "n"], "i").collect(), key=lambda r: r.i)]
    assert got == sorted(rows)
    assert sorted(r.i for r in global_index(df, ["f", "n"], "i").collect()) == list(range(len(rows)))


def test_range_partitioning_spreads_a_hot_group_over_tasks(spark):
    # value_at_rank and global_index range-partition on (keys, value); a group holding a third
    # of all rows must span several partitions instead of landing in one task.
    from pyspark.sql import functions as F

    rows = [("hot" if i % 3 == 0 else f"g{i % 50}", float(i)) for i in range(30000)]
    df = spark.createDataFrame(rows, "g string, v double").repartitionByRange(8, "g", "v")
    per_part = df.where("g = 'hot'").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_part) >= 3
    assert max(r["count"] for r in per_part) < 10000
