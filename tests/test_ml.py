"""Analyses without a fixed output, checked by brute force or held-out accuracy."""

from __future__ import annotations

import random

from assaylake.ml import expression, profiles, sequences

AA = "ACDEFGHIKLMNPQRSTVWY"
REC_SCHEMA = "protein_id string, sequence string"


def _mutate(rnd, s, n):
    s = list(s)
    for i in rnd.sample(range(len(s)), n):
        s[i] = rnd.choice([a for a in AA if a != s[i]])
    return "".join(s)


def _edit(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(9)
    bases = ["".join(rnd.choice(AA) for _ in range(150)) for _ in range(12)]
    rows, seqs = [], {}
    for i, b in enumerate(bases):
        for v in range(3):
            s = b if v == 0 else _mutate(rnd, b, v)
            pid = f"P{i:02d}{v}"
            seqs[pid] = s
            # Made-up records: spacing and case vary, and one exact copy under another id.
            rows.append((pid, s.lower() if v == 2 else s[:70] + "\n " + s[70:]))
    rows.append(("Z000", seqs["P000"]))
    got = {(r.protein_a, r.protein_b): r.edit_distance for r in sequences.near_duplicate_pairs(spark.createDataFrame(rows, REC_SCHEMA), max_edits=5).collect()}
    ids = sorted(seqs)
    want = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            d = _edit(seqs[a], seqs[b])
            if d <= 5:
                want[(a, b)] = d
    assert got == want


def test_few_segment_places_find_every_pair_within_the_distance():
    rnd, edits = random.Random(3), 5
    places = sequences.segment_places(edits)
    assert len(places) == 82
    for _ in range(3000):
        one = [rnd.choice("ACD") for _ in range(rnd.randrange(6, 30))]
        other = list(one)
        for _ in range(rnd.randrange(edits + 1)):
            at = rnd.randrange(len(other))
            other[at : at + rnd.randrange(2)] = rnd.choice(["", "A", "C"])
        short, long = sorted(("".join(one), "".join(other)), key=len)
        cuts = [n * len(short) // (edits + 1) for n in range(edits + 2)]
        assert any(
            cuts[n] + shift >= 0 and long[cuts[n] + shift :].startswith(short[cuts[n] : cuts[n + 1]])
            for less, n, shift in places
            if less == len(long) - len(short)
        )


def test_features_normalize_a_sequence_once(spark, capsys):
    df = spark.createDataFrame([("P1", "ac\u00a0 Ca", 1.0, 2.0, "Fab"), ("P2", None, None, None, None)], "protein_id string, sequence string, molecular_weight_da double, theoretical_pi double, structure_type string")
    features = expression.protein_features(df)
    first, second = sorted(features.collect(), key=lambda r: r.protein_id)
    assert (first.seq_length, first.frac_A, first.frac_C, first.frac_D) == (4.0, 0.5, 0.5, 0.0)
    assert (second.seq_length, second.frac_A) == (0.0, 0.0)
    capsys.readouterr()
    features.explain()
    assert capsys.readouterr().out.count("translate(sequence") <= 2  # the value, and whether it is empty


def test_expression_model_beats_the_mean_on_held_out_proteins(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(400):
        n = rnd.randrange(50, 400)
        seq = "".join(rnd.choice(AA) for _ in range(n))
        weight = n * 110.0
        label = 2.0 * n + 50 * seq.count("W") / n * 100 + rnd.gauss(0, 10)
        rows.append((f"P{i}", seq, weight, 6.0 + rnd.random(), rnd.choice(["Fab", "VHH"]), None if i % 10 == 0 else label))
    df = spark.createDataFrame(rows, "protein_id string, sequence string, molecular_weight_da double, theoretical_pi double, structure_type string, expression_level_mg_L double")
    out = expression.train_and_score(df).collect()
    assert len(out) == 400
    assert {r.split for r in out} == {"train", "holdout", "unlabelled"}
    assert all(r.predicted_expression_level is not None for r in out)
    assert out[0].holdout_r2 > 0.8


def test_profile_clusters_separate_two_shapes(spark):
    rows = []
    for p in range(20):
        rising = p % 2 == 0
        for t in (1, 4, 24, 72, 168):
            c = float(t) if rising else 200.0 / t
            for m in range(2):
                rows.append((f"P{p:02d}", t, c * (1 + 0.01 * m), "liver"))
    df = spark.createDataFrame(rows, "protein_id string, timepoint bigint, concentration_ug_ml double, tissue string")
    out = {r.protein_id: r.cluster for r in profiles.cluster_profiles(df, k=2).collect()}
    rising = {out[f"P{p:02d}"] for p in range(0, 20, 2)}
    falling = {out[f"P{p:02d}"] for p in range(1, 20, 2)}
    assert len(rising) == 1 and len(falling) == 1 and rising != falling


def test_profile_clusters_tell_tissues_apart_and_keep_sparse_proteins(spark):
    rows = []
    for p in range(20):
        high, low = ("tumor", " Liver") if p % 2 == 0 else ("liver", "tumor")
        for t in (1, 24, 168):
            rows += [(f"P{p:02d}", t, 90.0 + p, high), (f"P{p:02d}", t, 1.0, low)]
    rows += [("single", 24, 50.0, "tumor"), ("zero", 1_000_000, 0.0, None), ("invalid", 24, float("inf"), "tumor"), ("invalid", 24, -1.0, "liver")]
    df = spark.createDataFrame(rows, "protein_id string, timepoint bigint, concentration_ug_ml double, tissue string")
    out = {r.protein_id: r for r in profiles.cluster_profiles(df, k=4).collect()}
    assert set(out) == {f"P{p:02d}" for p in range(20)} | {"single", "zero"}
    assert not {out[f"P{p:02d}"].cluster for p in range(0, 20, 2)} & {out[f"P{p:02d}"].cluster for p in range(1, 20, 2)}
    assert set(out["zero"].profile) == {0.0} and sorted(out["single"].profile)[-2:] == [0.0, 1.0]
    assert profiles.cluster_profiles(df.limit(0)).count() == 0
