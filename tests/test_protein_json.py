"""Protein document validation and record extraction against Python's json module."""

from __future__ import annotations

import json

import pytest

from assaylake.sources import protein_json as J

REC = {
    "protein_id": "AB7",
    "sequence": "DIQMT",
    "molecular_weight_da": 14250.5,
    "theoretical_pi": 8.1,
    "structure_type": "nanobody",
    "target": "EGFR",
    "developability_metrics": {"aggregation_score": 0.12, "stability_score": 0.71, "expression_level_mg_L": 95.5},
}

# Made-up documents for the test, one per failure mode plus accepted odd records.
DOCS = {
    "ok.json": json.dumps({"proteins": [REC, {**REC, "protein_id": "CD9", "developability_metrics": {}}]}),
    "pretty.json": json.dumps({"proteins": [{**REC, "assay_notes": "café — ok", "extra": 1}]}, indent=2),
    "nested_id.json": json.dumps({"proteins": [{**REC, "developability_metrics": {**REC["developability_metrics"], "protein_id": "OTHER"}}]}),
    "no_id.json": json.dumps({"proteins": [{k: v for k, v in REC.items() if k != "protein_id"}]}),
    "text_weight.json": json.dumps({"proteins": [{**REC, "molecular_weight_da": "123.5", "theoretical_pi": "high"}]}),
    "escaped.json": '{"proteins": [{"protein_id": "AB-\\u00e9", "developability_metrics": {"aggregation_score": 1}}]}',
    "truncated.json": json.dumps({"proteins": [REC]})[:40],
    "empty.json": "",
    "data_key.json": json.dumps({"data": []}),
    "array.json": json.dumps([REC]),
    "empty_array.json": json.dumps({"proteins": []}),
    "null_array.json": json.dumps({"proteins": None}),
    "not_array.json": json.dumps({"proteins": {"a": 1}}),
    "no_metrics.json": json.dumps({"proteins": [REC, {k: v for k, v in REC.items() if k != "developability_metrics"}]}),
    "repeated_keys.json": '{"proteins": null, "proteins": [{"protein_id": "A", "protein_id": "B", "target": "x\\ny", "molecular_weight_da": 5, '
    '"developability_metrics": null, "developability_metrics": {"stability_score": 1, "stability_score": 0.5}}, '
    '{"protein_id": "C", "developability_metrics": {}}]}',
    "repeated_then_text.json": '{"proteins": [], "proteins": []} more',
    "repeated_then_value.json": '{"proteins": [], "proteins": []}, 1',
    "repeated_without_proteins.json": '{"a": 1, "a": 2}',
    "repeated_null.json": '{"proteins": [], "proteins": null}',
    "repeated_in_array.json": '[{"a": 1, "a": 2}]',
    "repeated_no_metrics.json": '{"proteins": [{"protein_id": "A", "protein_id": null}]}',
    "repeated_single_quotes.json": "{'proteins': [], 'proteins': []}",
    "null_metrics.json": json.dumps({"proteins": [{**REC, "developability_metrics": None}]}),
}


def python_verdict(body: str):
    try:
        v = json.loads(body)
    except ValueError:
        return "invalid_json", None, None
    if not isinstance(v, dict) or "proteins" not in v:
        return "missing_proteins_key", None, None
    p = v["proteins"]
    if not isinstance(p, list) or not p:
        return "empty_proteins", None, None
    n_without = sum(1 for r in p if not isinstance(r, dict) or r.get("protein_id") is None)
    if any(not isinstance(r, dict) or r.get("developability_metrics") is None for r in p):
        return "missing_metrics", len(p), n_without
    return "ok", len(p), n_without


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n, 7, b) for n, b in DOCS.items()], "doc_name string, run_id bigint, body string")


def test_verdicts_match_python(docs):
    got = {r.doc_name: (r.verdict, r.n_records, r.n_without_id) for r in J.document_verdicts(docs).collect()}
    assert got == {n: python_verdict(b) for n, b in DOCS.items()}


def _num(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def test_info_and_metric_rows(docs):
    checked = J.with_verdicts(docs)
    info = {(r.doc_name, r.position): r for r in J.info_rows(checked).collect()}
    metrics = {(r.doc_name, r.position): r for r in J.metric_rows(checked).collect()}
    want_keys = set()
    for name, body in DOCS.items():
        if python_verdict(body)[0] != "ok":
            continue
        for pos, rec in enumerate(json.loads(body)["proteins"]):
            want_keys.add((name, pos))
            row = info[(name, pos)]
            assert row.protein_id == rec.get("protein_id")
            assert row.sequence == rec.get("sequence")
            assert row.molecular_weight_da == _num(rec.get("molecular_weight_da"))
            assert row.theoretical_pi == _num(rec.get("theoretical_pi"))
            assert row.assay_notes == rec.get("assay_notes")
            assert row.run_id == 7
            m = metrics[(name, pos)]
            assert m.protein_id == rec.get("protein_id")
            for f in J.METRIC_FIELDS:
                assert m[f] == _num(rec["developability_metrics"].get(f))
    assert set(info) == want_keys and set(metrics) == want_keys


def test_rejected_documents_keep_their_verdict(docs):
    rejected = {r.doc_name: r.verdict for r in J.rejected(J.with_verdicts(docs)).collect()}
    assert rejected == {n: python_verdict(b)[0] for n, b in DOCS.items() if python_verdict(b)[0] != "ok"}


def test_read_documents_from_files(spark, tmp_path):
    for n in ("ok.json", "pretty.json", "empty_array.json"):
        (tmp_path / n).write_text(DOCS[n])
    df = J.read_documents(spark, str(tmp_path), 3)
    got = {r.doc_name: (r.run_id, r.body) for r in df.collect()}
    assert got == {n: (3, DOCS[n]) for n in ("ok.json", "pretty.json", "empty_array.json")}


def test_read_document_lines(spark, tmp_path):
    names = ["ok.json", "truncated.json", "empty_array.json"]
    (tmp_path / "docs.jsonl").write_text("\n".join(DOCS[n] for n in names) + "\n\n")
    docs = J.read_document_lines(spark, str(tmp_path / "docs.jsonl"), 4)
    got = {r.doc_name: (r.verdict, r.n_records) for r in J.document_verdicts(docs).collect()}
    assert got == {f"docs.jsonl:{i + 1}": python_verdict(DOCS[n])[:2] for i, n in enumerate(names)}
