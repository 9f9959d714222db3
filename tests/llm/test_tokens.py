"""Token counts, token files and packing against the tokenizers library and round trips."""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assaylake.llm.encoding import PieceEncoder
from assaylake.llm.packing import pack_documents, pack_histogram, plan_sequences
from assaylake.llm.token_counts import token_counts
from assaylake.llm.token_files import Boundaries, read_token_files, write_token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")

# Made up for the tests: odd white space, special strings, combining marks, long words.
ODD = [
    None,
    "",
    " ",
    "   ",
    "one",
    " lead and  double   triple ",
    "line \n\n break\n \n end  ",
    "a <|endoftext|> b<|endoftext|>",
    "tab\t\x1c\x85   x",
    "Ünïcödé é ΣΑΣ 日本語 😀😀 I'm they're 12345",
    "x" * 5_000,
    "same words " * 3_000,
]


def ids_of(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_the_whole_text(name):
    path = os.path.join(FOLDER, name)
    whole, pieces = Tokenizer.from_file(path), PieceEncoder(path)

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(st.text(st.sampled_from("aAé ß'1.\n\t  \x1c\x85́Σ<|>") | st.characters(codec="utf-8"), max_size=60))
    def check(text):
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == want
        assert pieces.count(text) == len(want)

    check()
    for text in [*ODD, "a" + " " * 1_000_000 + "b"]:
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == ids_of(path, text)


def test_a_tokenizer_that_keeps_case_is_left_to_the_library(tmp_path):
    spec = json.loads(Tokenizer.from_file(os.path.join(FOLDER, FILES[0])).to_str())
    spec["normalizer"] = None
    (tmp_path / "cased.json").write_text(json.dumps(spec))
    text = "Hello World, été isn't HERE"
    assert np.frombuffer(PieceEncoder(str(tmp_path / "cased.json")).encode(text), "<u4").tolist() == ids_of(str(tmp_path / "cased.json"), text)


def test_token_counts(spark):
    path = os.path.join(FOLDER, FILES[0])
    docs = spark.createDataFrame([*enumerate(ODD), (1, ""), (None, "no id")], "doc_id long, text string")
    got = sorted(map(tuple, token_counts(docs, path, limit=100).collect()), key=str)
    rows = [*enumerate(ODD), (1, ""), (None, "no id")]
    want = [(i, len((t or "").encode()), n := len(ids_of(path, t)), n > 100) for i, t in rows]
    assert got == sorted(want, key=str)
    assert token_counts(docs.limit(0), path).count() == 0


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 5_000), min_size=1, max_size=300))
def test_boundaries_round_trip(lengths):
    ends = np.cumsum(lengths)
    coded = Boundaries.of(ends)
    assert coded.ends().tolist() == ends.tolist()
    assert [coded.end(i) for i in range(len(ends))] == ends.tolist()


def test_boundaries_are_small():
    ends = np.cumsum(np.full(100_000, 700))
    coded = Boundaries.of(ends)
    assert len(coded.low) + len(coded.high) + len(coded.select) < 100_000 * 12 / 8


def test_token_files_round_trip(spark, scratch):
    path = os.path.join(FOLDER, FILES[0])
    rows = [(9 * i % 100, f"text number {i} " * (i % 7)) for i in range(100)] + [(200 + i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    write_token_files(docs, f"{scratch}/tokens", path, end_id=2)
    got = sorted(read_token_files(spark, f"{scratch}/tokens").collect())
    at = 0
    assert [r.doc_id for r in got] == sorted(i for i, _ in rows)
    for row, (_, text) in zip(got, sorted(rows, key=lambda r: r[0])):
        want = [*ids_of(path, text), 2]
        assert (row.start, row.n_tokens) == (at, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        at += len(want)
    write_token_files(docs.limit(0), f"{scratch}/no-tokens", path, end_id=2)
    assert read_token_files(spark, f"{scratch}/no-tokens").count() == 0


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), min_size=1, max_size=64))
def test_patterns_hold_every_length_once(histogram):
    packed = defaultdict(int)
    for pattern, count in pack_histogram(histogram, 64):
        assert sum(pattern) <= 64
        for length in pattern:
            packed[length] += count
    assert packed == histogram
    ranks = defaultdict(list)
    for length, first, end, *_ in plan_sequences(histogram, 64):
        ranks[length].append((first, end))
    for length, spans in ranks.items():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] == histogram[length]
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_packing_a_dominant_length_wastes_little(spark):
    """A third of the documents share one length that does not divide the sequence length."""
    path = os.path.join(FOLDER, FILES[1])
    rows = [(i, "word " * (600 if i % 3 == 0 else i % 97)) for i in range(900)] + [(1_000 + i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    pieces = pack_documents(docs, path, end_id=0).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    texts = dict(rows)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, p.ids))
    for doc_id, parts in documents.items():
        want = np.array([*ids_of(path, texts[doc_id]), 0], "<u4").tobytes()
        assert zlib.crc32(b"".join(ids for _, ids in sorted(parts))) == zlib.crc32(want)
    assert len(documents) == len(rows)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert sum(p.length for p in pieces) > 0.97 * 1024 * len(sequences)
    assert pack_documents(docs.limit(0), path, end_id=0).count() == 0
