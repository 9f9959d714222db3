"""Token counts of whole texts by a two-tier lookup, without shuffling any word.

The first tier is a compact table of the corpus's most frequent white-space pieces and
their token counts, broadcast to every task. Pieces it lacks are encoded once per Python
worker and kept in that worker's bounded cache. The frequent pieces come from a mergeable
top-k sketch over all texts: each task sends its sketch, never its words.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from assaylake.llm.encoding import CACHE_PIECE_CHARS, encoder

#: Pieces in the broadcast table, and counters per sketch. Both bound what reaches the driver.
FREQUENT_PIECES = 20_000
SKETCH_ITEMS = 65_536
_SKETCH_GROUPS = 64


def frequent_pieces(docs: DataFrame, text_col: str = "text", keep: int = FREQUENT_PIECES) -> list[str]:
    """The ``keep`` most frequent pieces between spaces over all texts, approximately.

    Sketches merge in two steps, so no task reads one from every other task.
    """
    pieces = docs.select(
        F.pmod(F.spark_partition_id(), F.lit(_SKETCH_GROUPS)).alias("part"),
        F.explode(F.split(F.col(text_col), " ")).alias("piece"),
    ).where(F.length("piece").between(1, CACHE_PIECE_CHARS))
    parts = pieces.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(piece, {SKETCH_ITEMS})").alias("sketch"))
    # Grouped by a constant: an ungrouped aggregate fails on partitions without a sketch.
    merged = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {SKETCH_ITEMS})").alias("sketch"))
    top = merged.select(F.expr(f"approx_top_k_estimate(sketch, {keep})").alias("top")).first()
    return [entry["item"] for entry in top["top"]] if top and top["top"] else []


def token_counter(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> Column:
    """A column with the number of tokens of ``text_col``, its frequent pieces taken from ``docs``."""

    tokens = encoder(tokenizer_path)
    lead = " " if tokens.keeps_spaces else ""
    frequent = frequent_pieces(docs, text_col)
    encoded = tokens.tokenizer.encode_batch([lead + piece for piece in frequent], add_special_tokens=False)
    known = {piece: len(ids) for piece, ids in zip(frequent, encoded)}
    table = docs.sparkSession.sparkContext.broadcast(known)

    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        own = encoder(tokenizer_path)
        return pd.Series([own.count(t, table.value) for t in texts], dtype="int64")

    return count(F.col(text_col))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of every text in bytes and tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (as the tokenizers library counts
    the whole text, without added tokens) and ``over_limit``: more than ``limit`` tokens. A
    null or empty text has zero of both; repeated rows and null ids come back as given.
    Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = rows.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_counter(rows, tokenizer_path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
