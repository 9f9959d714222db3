"""Exact deduplication by content, in DataFrame operations only.

Texts are grouped by a 128-bit hash of their normalised content, and compared byte for byte
within a group: grouping by hash and text keeps apart what merely shares a hash. Each task
collapses its copies before the shuffle, and the comparison ends in one narrow row per
repeated content, which is joined back to the documents, so a content that holds a third of
all rows meets no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """``text`` without space, tab, line feed, vertical tab, form feed and carriage return."""
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: the row that stays for its content, and whether it is the one.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text). Of equal contents the longest original text stays, then the smallest
    id. A null text counts as empty; empty texts are equal. Rows without an id are never
    preferred to rows with one. Rows that repeat id and text are all counted and share one
    answer. Other columns of ``docs`` are ignored.
    """
    raw = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("raw"))
    texts = raw.select("doc_id", F.length("raw").alias("chars"), without_white_space(F.col("raw")).alias("content"))
    texts = texts.withColumn("hash", F.unhex(F.md5("content")))
    narrow = texts.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
    # Named so that the smallest struct is the row that stays.
    rank = F.struct(F.col("doc_id").isNull(), -F.col("chars"), F.col("doc_id"))
    contents = (
        texts.groupBy("hash", "content")
        .agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(
            "hash",
            F.sha2("content", 256).alias("text_sha256"),
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
        )
    )
    return narrow.join(contents, ["hash", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
