"""The text jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``.

Each job applies one operator of this package to a whole table and returns its full result.
Tokenizer files are looked up in ``tokenizer_dir``, by default the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm import (
    centroid_clusters,
    chat,
    decontamination,
    exact_dedup,
    language,
    near_duplicates,
    neighbour_graph,
    packing,
    personal_data,
    ranked_search,
    token_counts,
    token_files,
)
from assaylake.tables import checkpoint_root, read_table

DOCUMENTS = "documents"
BENCHMARK = "benchmark"
CONVERSATIONS = "conversations"
EMBEDDINGS = "embeddings"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _crc32_of(ids: str) -> Column:
    return F.crc32(F.col(ids)).alias("ids_crc32")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over 4-word shingles differ in at most 4 bits."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS), shingle_words=4, max_bits=4)


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that begins no longer one, as a training text."""
    return chat.format_chats(read_table(spark, data_dir, CONVERSATIONS))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and report each document's ids.

    The files go to a new folder under the shared checkpoint folder.
    """
    path = f"{checkpoint_root(spark)}/token-files/{uuid.uuid4().hex}"
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    token_files.write_token_files(read_table(spark, data_dir, DOCUMENTS), path, tokenizer, end_id=2)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", _crc32_of("ids"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are equal apart from white space, and the one of each group that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, DOCUMENTS))


def leaked_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the passages' places."""
    return decontamination.benchmark_passages(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return token_counts.token_counts(read_table(spark, data_dir, DOCUMENTS), tokenizer, limit=2048)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    model = language.fit_on(docs.where(~language.held_out(F.col("doc_id"))))
    labelled = language.identify_languages(docs, model)
    return labelled.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as training sequences of at most 1,024 tokens; one row per piece."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.pack_documents(read_table(spark, data_dir, DOCUMENTS), tokenizer, end_id=0, size=1024)
    return pieces.select("doc_id", "start", "length", _crc32_of("ids"), "doc_tokens", "sequence_id", "offset")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``n_*`` and ``base_sha256`` cover what the rules for fixed forms find, ``spans`` adds what
    patterns discovered. Spans are written ``kind:start:end`` and joined by commas.
    """
    found = personal_data.find_personal_data(read_table(spark, data_dir, DOCUMENTS))
    base = F.filter("spans", lambda span: span["by_rule"])
    counts = [_count_of(base, kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans")
    )


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its cluster, its distance from the centroid, and the clusters' inertia."""
    return centroid_clusters.cluster_vectors(read_table(spark, data_dir, EMBEDDINGS), clusters=16, rounds=3, dims=64)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, among all vectors."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    return neighbour_graph.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, keep=20)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item's text best."""
    return ranked_search.ranked_documents(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK), keep=20)


def _count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
