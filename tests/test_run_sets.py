"""Exposure over sets of runs against all their measurements."""

from __future__ import annotations

import math
from collections import defaultdict

from table_checks import folder_or_skip

from assaylake.plans import run_sets
from assaylake.tables import IN_VIVO_MEASUREMENTS, read_table


def test_answers_stay_within_their_error(spark, sf_small):
    for data_dir in (sf_small, folder_or_skip("odd")):
        groups = defaultdict(list)
        rows = read_table(spark, data_dir, IN_VIVO_MEASUREMENTS).collect()
        last = {r.run_id for r in rows}
        for r in rows:
            for run in range(r.run_id, r.run_id + 12):
                if run in last:
                    groups[run, r.tissue, r.payload].append(r)
        got = run_sets.exposure_for_run_sets(spark, data_dir).collect()
        assert {(r.last_run_id, r.tissue, r.payload) for r in got} == set(groups) and len(got) == len(groups)
        for r in got:
            own = groups[r.last_run_id, r.tissue, r.payload]
            valid = sorted(x for x in (o.concentration_ug_ml for o in own) if x is not None and not math.isnan(x))
            mice = len({o.mouse_id for o in own} - {None})
            assert (r.n_rows, r.n_valid) == (len(own), len(valid))
            assert abs(r.approx_n_mice - mice) <= 0.05 * mice
            if valid:
                ranks = [i + 1 for i, x in enumerate(valid) if x == r.approx_median]
                assert min(abs(k - math.ceil(len(valid) / 2)) for k in ranks) <= 0.01 * len(valid)
            else:
                assert r.approx_median is None


def test_a_run_loaded_again_replaces_its_own_summary(spark, tmp_path):
    """Made-up measurements: 3,000 mice, half of them seen in both runs."""
    schema = "run_id long, tissue string, payload string, mouse_id string, concentration_ug_ml double"
    rows = [(run, "liver", None, f"m{i + 1_000 * run}", float(i)) for run in (1, 2) for i in range(2_000)]
    path = str(tmp_path / "summaries")
    run_sets.store_summaries(spark.createDataFrame(rows[:50] + rows[2_000:], schema), path)
    run_sets.store_summaries(spark.createDataFrame(rows[:2_000], schema), path)
    sets = spark.createDataFrame([(9, 1), (9, 2), (8, 1), (7, 3)], "set_id long, run_id long")
    got = {r.set_id: r for r in run_sets.exposure_of(spark.read.parquet(path), sets).collect()}
    assert set(got) == {8, 9} and (got[8].n_rows, got[9].n_rows) == (2_000, 4_000)
    assert abs(got[9].approx_n_mice - 3_000) < 100 and abs(got[9].approx_median - 1_000) < 40
