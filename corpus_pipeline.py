"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and works on
every document the step before it kept; ``run`` applies them to the documents table. All
steps but the last return the columns of ``docs``.

Every row is judged by itself, also when it has no id or shares one with another row. Empty
tables pass through every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm import decontamination, exact_dedup, jobs, language, near_duplicates, packing
from assaylake.operators.ordering import materialize
from assaylake.tables import read_table

#: Share of a document's words that its language must make up for the document to stay.
MIN_LANGUAGE_SHARE = 0.4


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for every row, stored so that it stays the same in every pass."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()))


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with a key made of id and text, the same in every pass without a stored copy.

    Rows that share it have equal texts, so it serves where a text alone decides on its row.
    It has 16 bytes: a table of dropped keys should stay small enough to be broadcast, as the
    texts would be shuffled otherwise.
    """
    text = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    both = F.sha2(F.concat(text, F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.withColumn("_row", F.substring(F.unhex(both), 1, 16))


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose keys are not in the only column of ``dropped``, less the key."""
    rows = materialize(dropped.toDF("_row").distinct())
    return keyed.join(rows, "_row", "left_anti").drop("_row")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in which no language prevails.

    When no document is labelled, languages can't be told apart: only documents without a
    letter are dropped.
    """
    model = language.fit_on(docs)
    if model is None:
        return docs.where(F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}"))
    named = _named(docs)
    labelled = language.identify_languages(named, model, id_col="_row")
    rejected = (F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < MIN_LANGUAGE_SHARE)
    return _without(named, labelled.where(rejected).select("doc_id"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of those that are equal apart from white space; a repeated row once."""
    fate = materialize(exact_dedup.exact_duplicates(docs))
    key = ["_id", "_hash"]
    named = fate.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_hash"), "kept")
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = docs.withColumn("_content", F.sha2(exact_dedup.without_white_space(text), 256))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_content") == F.col("_hash"))
    dropped = named.where("NOT kept").select(*key).distinct()
    repeated = named.where("kept").groupBy(*key).count().where("count > 1").select(*key)
    single = marked.join(dropped.unionByName(repeated), same, "left_anti")
    once = marked.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_content"])
    return single.unionByName(once).drop("_content")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates; one without an id only if none has one."""
    keyed = _keyed(docs)
    groups = near_duplicates.near_duplicate_groups(keyed, id_col="_row", shingle_words=4, max_bits=4)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id")
    members = materialize(keyed.select("_row", "doc_id").join(groups, "_row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return _without(keyed, members.select("_row").join(kept, "_row", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    named = _named(docs)
    leaks = decontamination.benchmark_passages(named, read_table(spark, data_dir, "benchmark"), id_col="_row")
    return _without(named, leaks.select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode and pack what is left into sequences of at most 1,024 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), end_id=0, size=1024)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_duplicates),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's result is stored first."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
