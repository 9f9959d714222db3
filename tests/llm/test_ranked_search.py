"""Ranked search on small made-up texts, against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from assaylake.llm import ranked_search
from assaylake.llm.ranked_search import Postings, ranked_documents, term_counts

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def scored(docs, items, keep):
    counts = [(i, terms(text)) for i, text in docs]
    n_docs, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(word for _, c in counts for word in c)
    out = []
    for item_id, text in items:
        found = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * n_docs // length
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
            score = sum(k * weight(w) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w, k in terms(text).items() if c[w])
            if score and doc_id is not None:
                found.append((-score, doc_id))
        out += [(item_id, rank + 1, d, -s) for rank, (s, d) in enumerate(sorted(found)[:keep])]
    return sorted(out)


def made_up(rng, n):
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "don't", "ß9", "\u0085x", "naïve_x"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return " ".join(rng.choices(words, weights, k=n))


def test_terms_are_counted_across_chunks(monkeypatch):
    monkeypatch.setattr(ranked_search, "_CHUNK", 7)
    text = "Ab,ab\tÄB äb 9x_y\x7fz\u0085 " * 9
    assert {w.decode(): n for w, n in term_counts(text).items()} == terms(text)
    assert not term_counts(None) and not term_counts(" .,\n")


def test_best_documents_equal_scoring_all(spark, monkeypatch):
    rng = random.Random(2)
    docs = [(i * 3, made_up(rng, rng.choice([1, 8, 40, 900]))) for i in range(300)]
    docs += [(2_000 + i, "w1 w2 w50 copied") for i in range(150)] + [(5_000, None), (5_001, ""), (None, "w1 w2"), docs[0]]
    items = [(i, made_up(rng, 12)) for i in range(15)] + [(90, None), (91, "unheard"), (92, "copied W1 w1"), (92, "copied W1 w1")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, length int")
    want = scored(docs, items, 20)
    for postings, chars, batch in ((1 << 20, 1 << 20, 128), (500, 100, 2)):
        monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
        monkeypatch.setattr(ranked_search, "QUERY_CHARS", chars)
        monkeypatch.setattr(ranked_search, "_BATCH", batch)
        assert sorted(map(tuple, ranked_documents(frame, asked).collect())) == want
    assert ranked_documents(frame.limit(0), asked).count() == ranked_documents(frame, asked.limit(0)).count() == 0


def test_most_documents_are_never_scored():
    rng = np.random.default_rng(1)
    lists = [np.flatnonzero(rng.random(20_000) < share) for share in (0.5, 0.2, 0.01)]
    term = np.repeat(np.arange(3), [len(x) for x in lists])
    impact = rng.pareto(2, len(term)).clip(0, 50) * 1_000
    postings = Postings(term, np.concatenate(lists), impact.astype(np.int64), 20_000)
    opened, bounds = [0], postings._bounds
    postings._bounds = lambda w, low, high: opened.__setitem__(0, opened[0] + low.shape[1]) or bounds(w, low, high)
    documents, scores = postings.best(np.arange(3), np.array([1, 3, 9]), 10)
    every = np.zeros(20_000, dtype=np.int64)
    np.add.at(every, postings.document, postings.impact * np.array([1, 3, 9])[term])
    assert documents.tolist() == np.lexsort((np.arange(20_000), -every))[:10].tolist()
    assert scores.tolist() == every[documents].tolist()
    assert opened[0] < 10_000
