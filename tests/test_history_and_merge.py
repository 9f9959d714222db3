"""Upserts and version histories: applying runs one at a time equals applying them at once."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

REC_SCHEMA = (
    "protein_id string, sequence string, molecular_weight_da double, theoretical_pi double, structure_type string, "
    "target string, developability_metrics struct<aggregation_score:double,stability_score:double,"
    "expression_level_mg_L:double,protein_id:string>, assay_notes string, run_id bigint, doc_name string, position bigint"
)


def _records(spark):
    rnd = random.Random(3)
    rows = []
    for run in range(1, 7):
        for p in range(8):
            if rnd.random() < 0.3:
                continue
            metrics = None if rnd.random() < 0.1 else (float(rnd.randrange(3)), 0.5, None, None)
            seq = rnd.choice(["MKT", "MKV", None])
            for copy in range(rnd.choice([1, 1, 2])):
                rows.append((f"P{p}", seq, 100.0, None, "Fab", "T", metrics, None, run, f"d{run}_{copy}", copy))
    rows.append((None, "X", None, None, None, None, None, None, 1, "d1_0", 99))
    return spark.createDataFrame(rows, REC_SCHEMA)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


MEAS_SCHEMA = "obs_id bigint, v double, recorded_at timestamp_ntz"


def test_runs_merged_in_any_order_give_the_full_history(spark, tmp_path):
    from assaylake.plans.curation import protein_version_history

    records, want = _records(spark), None
    for nth, waves in enumerate(([range(1, 7)], [[1, 2, 5], [3, 6], [4]], [[6], [1], [2, 3, 4, 5]])):
        lake, seen = str(tmp_path / f"lake{nth}"), []
        for wave, runs in enumerate(waves):
            seen += runs
            data = str(tmp_path / f"data{nth}-{wave}")
            records.where(F.col("run_id").isin(seen)).write.parquet(f"{data}/protein_records.parquet")
            history = protein_version_history(spark, data, lake)
        got = sorted(map(str, history.collect()))
        want = want or got
        assert got == want
