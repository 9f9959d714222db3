"""Property tests: rank selection and file-order numbering agree with brute force."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from assaylake.operators.ordering import global_index, quantile_rank, value_at_rank

values = st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([0.0, 1.0, 1.0]))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), values), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, q=st.sampled_from([0.1, 0.5, 0.9, 1.0]))
def test_value_at_rank_is_the_kth_smallest(spark, data, q):
    df = spark.createDataFrame(data, "g string, v double")
    got = {r.g: (r.n_values, r.value_at_rank) for r in value_at_rank(df, ["g"], "v", quantile_rank(q)).collect()}
    groups = {}
    for g, v in data:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        s = sorted(vs, key=lambda x: (math.isnan(x), x))
        want = s[max(1, math.ceil(q * len(s))) - 1]
        n, v = got[g]
        assert n == len(s)
        assert (math.isnan(v) and math.isnan(want)) or v == want


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(st.tuples(st.text("xyz", min_size=1, max_size=2), st.integers(1, 50)), min_size=1, max_size=80, unique=True))
def test_global_index_follows_the_sort_order(spark, data):
    df = spark.createDataFrame(data, "f string, n bigint").repartition(3)
    got = [(r.f, r.n) for r in sorted(global_index(df, ["f", "n"], "i").collect(), key=lambda r: r.i)]
    assert got == sorted(data)


field_text = st.text(alphabet=st.sampled_from(list('ab ,"x1.-')), max_size=8)
