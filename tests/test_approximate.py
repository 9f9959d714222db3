"""Approximate statistics stay within their stated error bounds (checked against exact ranks)."""

from __future__ import annotations

import math

import pytest
from table_checks import duckdb_rows, folder_or_skip

from assaylake.plans import reports


def _folders():
    return ["sf0.001", "odd", "sf0.01"]


def _rank_window(values, v):
    """1-based rank range [lo, hi] that value ``v`` occupies among sorted ``values`` (NaN last)."""
    key = lambda x: (math.isnan(x), x)
    s = sorted(values, key=key)
    pos = [i + 1 for i, x in enumerate(s) if (math.isnan(x) and math.isnan(v)) or x == v]
    return (pos[0], pos[-1]) if pos else (None, None)


def _groups(d, key_sql, where=""):
    rows = duckdb_rows(d, f"SELECT {key_sql}, concentration_ug_ml FROM in_vivo_measurements WHERE concentration_ug_ml IS NOT NULL {where}")
    out = {}
    for *k, v in rows:
        out.setdefault(tuple(k), []).append(v)
    return out


def _check(values, v, q, tol):
    n = len(values)
    target = max(1, math.ceil(q * n))
    lo, hi = _rank_window(values, v)
    assert lo is not None, f"{v} is not an observed value"
    assert lo - tol * n <= target <= hi + tol * n, (target, lo, hi, n)


@pytest.mark.parametrize("folder", _folders())
def test_approx_distinct_mice_within_five_percent(spark, folder):
    d = folder_or_skip(folder)
    exact = dict(duckdb_rows(d, "SELECT tissue, count(DISTINCT mouse_id) FROM in_vivo_measurements GROUP BY tissue"))
    for r in reports.approx_distinct_mice_per_tissue(spark, d).collect():
        e = exact[r.tissue]
        assert abs(r.approx_n_mice - e) <= 0.05 * e
        assert (r.approx_n_mice == 0) == (e == 0)


@pytest.mark.parametrize("folder", _folders())
def test_approx_quantiles_ranks(spark, folder):
    d = folder_or_skip(folder)
    groups = _groups(d, "payload", "AND NOT isnan(concentration_ug_ml)")
    for r in reports.approx_concentration_quantiles(spark, d).collect():
        vals = groups.get((r.payload,), [])
        assert r.n_valid == len(vals)
        if not vals:
            assert r.p50 is None
            continue
        assert r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            _check(vals, v, q, 0.001)


@pytest.mark.parametrize("folder", _folders())
def test_approx_median_pk_ranks(spark, folder):
    d = folder_or_skip(folder)
    groups = _groups(d, "run_id, protein_id, tissue, timepoint")
    for r in reports.approx_median_pk(spark, d).collect():
        vals = groups.get((r.run_id, r.protein_id, r.tissue, r.timepoint), [])
        if not vals:
            assert r.approx_median is None
        else:
            _check(vals, r.approx_median, 0.5, 0.01)
