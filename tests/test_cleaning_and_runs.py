"""Threshold cleaner, run stamping, partition replacement, ledger and refresh safety."""

from __future__ import annotations


import pytest

from assaylake.operators.cleaning import threshold_filter
from assaylake.operators.runs import select_run, stamp_run
from assaylake.plans import runs as R
from assaylake.sinks import tables as sink


def test_threshold_keeps_strictly_greater_finite_or_infinite(spark):
    vals = [4.99, 5.0, 5.01, None, float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in vals], "affinity double")
    assert sorted(r.affinity for r in threshold_filter(df, "affinity").collect()) == [5.01, float("inf")]
    higher = threshold_filter(df, "affinity", 6.0).collect()
    assert [r.affinity for r in higher] == [float("inf")]


def test_refuse_overwriting_the_source():
    with pytest.raises(sink.SameTableError):
        sink.refuse_same_table("/lake/t", "file:///lake/t/")


def test_stamp_replaces_and_select_keeps_one_run(spark):
    df = spark.createDataFrame([(1, 47), (2, 48), (3, 48)], "x int, run_id bigint")
    stamped = stamp_run(df, 5)
    assert stamped.columns == ["x", "run_id"] and dict(stamped.dtypes)["run_id"] == "int"
    assert {r.run_id for r in stamped.collect()} == {5}
    assert [r.x for r in select_run(df, 48).orderBy("x").collect()] == [2, 3]


def test_ledger_ids_increase_and_caller_ids_are_checked(spark, tmp_path):
    lake = str(tmp_path / "lake")
    ledger = R.adopt_ledger(spark, lake, None)
    assert R.append_run(spark, ledger) == 1
    assert R.append_run(spark, ledger, run_id=10) == 10
    assert R.append_run(spark, ledger) == 11
    with pytest.raises(ValueError):
        R.append_run(spark, ledger, run_id=10)
    rows = spark.read.parquet(ledger).collect()
    assert sorted(r.run_id for r in rows) == [1, 10, 11]
    assert all(r.start_date_time is not None for r in rows)


LINES = [
    ("f.csv", 1, "protein_id,experiment_date,association_rate,disassociation_rate,affinity,experiment_temp,buffer_conditions,batch"),
    ("f.csv", 2, "PRT-1,1/2/24,1,0.1,10,25,PBS,X01"),
]
MEAS_SCHEMA = (
    "obs_id bigint, molecule string, mouse_id string, date string, tissue string, timepoint bigint, protein_id string, "
    "payload string, concentration_ug_ml double, run_id bigint, recorded_at timestamp_ntz"
)


def _inputs(spark, measurements=True):
    import datetime

    lines = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    # Made-up protein document for the test.
    body = '{"proteins": [{"protein_id": "PRT-1", "developability_metrics": {"aggregation_score": 0.1}}]}'
    docs = spark.createDataFrame([("d.json", 1, body)], "doc_name string, run_id bigint, body string")
    rows = [(1, "PRT-1-DM1", "M1", "1/1/24", "liver", 24, "PRT-1", "DM1", 3.0, 1, datetime.datetime(2024, 1, 2))]
    meas = spark.createDataFrame(rows if measurements else [], MEAS_SCHEMA)
    return lines, docs, meas


def test_every_measurement_lands_in_exactly_one_table(spark, tmp_path, sf_small):
    from assaylake.plans.quality import quarantine_bad_measurements

    lake = str(tmp_path / "lake")
    quarantined = quarantine_bad_measurements(spark, sf_small, lake=lake)
    clean = spark.read.parquet(f"{lake}/clean_in_vivo_measurements")
    total = spark.read.parquet(f"{sf_small}/in_vivo_measurements.parquet").count()
    assert clean.count() + quarantined.count() == total
    assert quarantined.where("reason IS NULL").count() == 0


def test_record_run_outputs_counts_and_refuses_unknown_runs(spark, tmp_path, sf_small):
    from assaylake.plans.runs import UnknownRunError, record_run_outputs

    lake = str(tmp_path / "lake")
    rows = {r.table_name: r for r in record_run_outputs(spark, sf_small, run_id=48, lake=lake).collect()}
    assert set(rows) == {"protein_records", "binding_assays", "in_vivo_measurements"}
    for name, r in rows.items():
        want = spark.read.parquet(f"{sf_small}/{name}.parquet").where("run_id = 48").count()
        assert (r.run_id, r.n_rows) == (48, want)
    with pytest.raises(UnknownRunError):
        record_run_outputs(spark, sf_small, run_id=4800, lake=lake)
    assert spark.read.parquet(f"{lake}/run_outputs").count() == 3
