"""Streaming jobs on made-up landed files: restarts and replayed batches add nothing twice."""

from __future__ import annotations

import datetime

from assaylake.operators import marts as M
from assaylake.streaming import files as SF


def _rows(start, n, run=1):
    t0 = datetime.datetime(2025, 1, 1)
    return [
        (i, f"P{i % 3}-DM1", f"M{i % 5}", "01/02/2025", "liver", 24, f"P{i % 3}", "DM1", float(i), run, t0 + datetime.timedelta(minutes=i))
        for i in range(start, start + n)
    ]


def _run(q):
    q.processAllAvailable()
    q.stop()


def _dated_rows():
    t0 = datetime.datetime(2025, 3, 1)
    dates = ["03/01/2025", "03/02/2025", "1/1/25", "2025-03-05", "bad", None, "02/20/2025"]
    return [
        (i, "P1-DM1", "M1", dates[i % len(dates)], "liver", 24, "P1", "DM1", 1.0, 1, t0 + datetime.timedelta(hours=i))
        for i in range(40)
    ]


def test_a_batch_of_many_files_is_looked_up_in_few_tasks(spark, tmp_path):
    landing, lake, cp = tmp_path / "landing" / "run_id=1", str(tmp_path / "lake"), str(tmp_path / "cp")
    landing.mkdir(parents=True)
    for i in range(60):  # made up for the test
        (landing / f"d{i}.json").write_text("{}")
    query = SF.start_document_ingest(SF.document_stream(spark, str(landing)), lake, cp)
    _run(query)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
    stages = [tracker.getStageInfo(s) for job in jobs for s in job.stageIds]
    assert 0 < max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(f"{lake}/rejected_protein_documents").count() == 60
