"""Protein JSON documents, validated and exploded on Spark.

A document is ``{"proteins": [record, ...]}``. Input is a document table
``(doc_name, run_id, body)``; :func:`read_documents` builds one from JSON files. Each
body is parsed once into a VARIANT, and every check is an expression over it, so a
document never leaves the task that reads it.

Verdicts, first failing check wins:

- ``invalid_json``: the body (empty included) is not valid JSON;
- ``missing_proteins_key``: not an object, or no ``proteins`` key;
- ``empty_proteins``: ``proteins`` is null, not an array, or empty;
- ``missing_metrics``: a record lacks ``developability_metrics`` or has it null;
- ``ok``.

Where an object repeats a key, its last value holds. VARIANT refuses such documents, so those it
does not parse are read a second time, record by record, into the fields that are staged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.sources.binding_csv import read_csv_lines

VERDICTS = ["invalid_json", "missing_proteins_key", "empty_proteins", "missing_metrics", "ok"]
_END = "end of document"
METRICS_FIELD = "developability_metrics"
METRIC_FIELDS = ["aggregation_score", "stability_score", "expression_level_mg_L"]

#: Record fields kept in the staged info table, with their types.
INFO_FIELDS = [
    ("protein_id", "string"),
    ("sequence", "string"),
    ("molecular_weight_da", "double"),
    ("theoretical_pi", "double"),
    ("structure_type", "string"),
    ("target", "string"),
    ("assay_notes", "string"),
]

INFO_COLUMNS = ["doc_name", "position", *[n for n, _ in INFO_FIELDS], "run_id"]
METRICS_COLUMNS = ["doc_name", "position", *METRIC_FIELDS, "protein_id", "run_id"]


def _absent(v: Column) -> Column:
    """True when a variant path is missing or holds JSON null."""
    return v.isNull() | F.is_variant_null(v)


def _get(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


#: A record as far as it is staged; values are cast later, as those of other documents are.
_RECORD = ", ".join(f"{name} string" for name, _ in INFO_FIELDS)
_RECORD += f", {METRICS_FIELD} struct<{', '.join(f'{name}: string' for name in METRIC_FIELDS)}>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_last_values(pair: Column) -> Column:
    """The document in front of the end mark as a VARIANT in which every key has its last value."""
    parts = F.from_json(pair, "array<string>", _STRICT)
    whole = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == _END)
    text = F.when(whole, F.get(parts, F.lit(0)))
    keys = F.json_object_keys(text)
    records = F.from_json(F.from_json(text, "proteins string", _STRICT)["proteins"], "array<string>", _STRICT)
    staged = F.transform(records, lambda record: F.from_json(record, _RECORD, _STRICT))
    document = F.when(F.array_contains(keys, "proteins"), F.to_variant_object(F.struct(staged.alias("proteins")))).otherwise(
        F.to_variant_object(F.struct(F.lit(0).alias("other")))
    )
    return F.when(keys.isNotNull(), document).when(text.isNotNull(), F.parse_json(F.lit("0")))


def with_verdicts(docs: DataFrame) -> DataFrame:
    """Documents with ``verdict``, ``n_records``, ``n_without_id`` and the record array ``_records``."""
    # The parser ignores text behind a value, so the body is parsed as the first of exactly
    # two array elements, the second being a mark: anything behind the document breaks that.
    pair = F.concat(F.lit("["), F.col("body"), F.lit(f', "{_END}"]'))
    parsed = docs.withColumn("_pair", F.try_variant_get(F.try_parse_json(pair), "$", "array<variant>"))
    whole = (F.size("_pair") == 2) & (F.try_variant_get(F.get("_pair", F.lit(1)), "$", "string") == _END)
    parsed = parsed.withColumn("_v", F.when(whole, F.get("_pair", F.lit(0))).when(F.col("_pair").isNull(), _with_last_values(pair))).drop("_pair")
    is_object = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    proteins = _get(F.col("_v"), "$.proteins")
    records = F.try_variant_get(proteins, "$", "array<variant>")
    parsed = parsed.withColumn("_p", F.when(is_object, proteins)).withColumn("_records", F.when(is_object, records))
    missing_metrics = F.exists(F.col("_records"), lambda r: _absent(_get(r, f"$.{METRICS_FIELD}")))
    without_id = F.size(F.filter(F.col("_records"), lambda r: _absent(_get(r, "$.protein_id"))))
    verdict = (
        F.when(F.col("_v").isNull(), "invalid_json")
        .when(~is_object | F.col("_p").isNull(), "missing_proteins_key")
        .when(F.is_variant_null(F.col("_p")) | F.col("_records").isNull() | (F.size("_records") == 0), "empty_proteins")
        .when(missing_metrics, "missing_metrics")
        .otherwise("ok")
    )
    counted = F.col("verdict").isin("missing_metrics", "ok")
    return (
        parsed.withColumn("verdict", verdict)
        .withColumn("n_records", F.when(counted, F.size("_records")).cast("long"))
        .withColumn("n_without_id", F.when(counted, without_id).cast("long"))
        .drop("_v", "_p")
    )


def document_verdicts(docs: DataFrame) -> DataFrame:
    """One verdict per document: ``(doc_name, verdict, n_records, n_without_id)``."""
    return with_verdicts(docs).select("doc_name", "verdict", "n_records", "n_without_id")


def _records(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        "doc_name", "run_id", F.posexplode("_records").alias("position", "_r")
    ).withColumn("position", F.col("position").cast("long"))


def info_rows(checked: DataFrame) -> DataFrame:
    """Records of accepted documents without the nested metrics object."""
    recs = _records(checked.where(F.col("verdict") == "ok"))
    fields = [F.try_variant_get(F.col("_r"), f"$.{n}", t).alias(n) for n, t in INFO_FIELDS]
    return recs.select("doc_name", "position", *fields, F.col("run_id").cast("int").alias("run_id"))


def metric_rows(checked: DataFrame) -> DataFrame:
    """The nested metrics of accepted documents, keyed by the record's own ``protein_id``."""
    recs = _records(checked.where(F.col("verdict") == "ok"))
    m = [F.try_variant_get(F.col("_r"), f"$.{METRICS_FIELD}.{n}", "double").alias(n) for n in METRIC_FIELDS]
    return recs.select(
        "doc_name",
        "position",
        *m,
        F.try_variant_get(F.col("_r"), "$.protein_id", "string").alias("protein_id"),
        F.col("run_id").cast("int").alias("run_id"),
    )


def rejected(checked: DataFrame) -> DataFrame:
    """Rejected documents with the name of the failed check, kept for review."""
    return checked.where(F.col("verdict") != "ok").select("doc_name", "run_id", "verdict", "body")


def read_documents(spark: SparkSession, path: str | list[str], run_id: int) -> DataFrame:
    """Read JSON files, one document per file, into ``(doc_name, run_id, body)``."""
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths, wholetext=True)
    return raw.select(
        F.col("_metadata.file_name").alias("doc_name"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.col("value").alias("body"),
    )


def read_document_lines(spark: SparkSession, path: str | list[str], run_id: int) -> DataFrame:
    """Read JSON Lines files, one document per line, into ``(doc_name, run_id, body)``.

    Unlike one-document files, a large JSON Lines file is split across many tasks. A
    document is named ``<file name>:<line number>``; line numbers are counted within each
    split and shifted by the sizes of the file's earlier splits. Empty lines are skipped.
    """
    lines = read_csv_lines(spark, path)
    return lines.where(F.col("line") != "").select(
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("doc_name"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.col("line").alias("body"),
    )
