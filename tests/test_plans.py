"""Plan shape: filters and column pruning reach the scan, and no Python runs per row."""

from __future__ import annotations

import os
import re

from assaylake.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_more_measurements_are_dealt_to_more_tasks_not_to_larger_ones(spark, monkeypatch, tmp_path):
    columns = ["string(id) obs_id", "'M1' mouse_id", "'P1' protein_id", "'liver' tissue", "id % 2 run_id", "'01/02/2025' date"]
    made_up = spark.range(200).selectExpr(*columns, "timestamp'2025-01-03 00:00:00' recorded_at")
    made_up.write.parquet(str(tmp_path / "in_vivo_measurements.parquet"))
    monkeypatch.setattr(reports, "ROWS_PER_TASK", 10, raising=False)
    summary = reports.mouse_study_summary(spark, str(tmp_path))
    dealt = re.findall(r"hashpartitioning\(obs_id#\w+, (\d+)\)", _plan(summary))
    assert dealt and all(int(n) >= 20 for n in dealt)
    assert summary.first()[:5] == ("M1", 200, 1, 1, 2)
