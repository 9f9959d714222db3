"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random
from pathlib import Path

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def prose(rng: random.Random, n: int = 60) -> str:
    return " ".join("".join(rng.choices("ska tor vin jul fra gre".split(), k=rng.randrange(1, 4))) for _ in range(n))


def test_rows_without_an_id_are_judged_one_by_one(spark, tmp_path):
    rng = random.Random(3)
    clean, copied, item = prose(rng), prose(rng, 300), prose(rng)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    named = [(i, prose(rng), "no") for i in range(5)]

    def left(stage, *texts):
        docs = spark.createDataFrame([*named, *((None, text, "no") for text in texts)], SCHEMA)
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert {r.doc_id for r in rows} == {None, *range(5)}
        return sorted(r.text for r in rows if r.doc_id is None)

    assert left(corpus_pipeline.identify_language, clean, "12 !") == [clean]
    assert left(corpus_pipeline.drop_near_duplicates, clean, copied, copied) == sorted([clean, copied])
    assert left(corpus_pipeline.drop_benchmark_leaks, clean, f"{clean} {item}") == [clean]


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "plain text", None), (2, "12 !", None), (3, None, None), (None, "été", None)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, None}


def test_texts_are_judged_without_storing_them_again(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    item = prose(rng)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=5_000)) for _ in range(100)]
    rows = [*((i, text, "no") for i, text in enumerate(texts)), (7, "12 !", "no"), (8, f"{texts[8]} {item}", "no"), (8, None, "no")]
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr("assaylake.operators.ordering.checkpoint_root", lambda _: str(tmp_path / "stored"))

    lettered = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert sorted(r.text for r in lettered.collect()) == sorted([*texts, rows[-2][1]])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.text or "" for r in clean.collect()) == sorted([*texts, "12 !", ""])
    stored = sum(f.stat().st_size for f in Path(tmp_path / "stored").rglob("*.parquet"))
    assert 0 < stored < sum(map(len, texts)) / 20
