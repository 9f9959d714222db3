"""Packing documents into training sequences by their length histogram.

Documents are encoded and cut into full sequences and a shorter tail. The tails' lengths
form a histogram with at most one entry per length, which is all the driver sees. Packing
works on that histogram, shortest pack first: lengths are placed from the longest to the
shortest, each into the pack with the fewest tokens that it fits, and packs of equal
contents are one pattern with a count. Patterns are joined back to the tails by length and
rank.

A pattern that would leave more than ``MAX_PADDING`` of a sequence empty (as when most
documents have one length) is taken apart: its tails are laid end to end and cut at the
sequence borders, so only the very last sequence is padded.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.encoding import encoder
from assaylake.operators.ordering import materialize

#: Largest share of a packed sequence that may stay empty.
MAX_PADDING = 0.01
#: Offsets (one row per task and length) up to this many rows are broadcast, more are shuffled.
BROADCAST_ROWS = 1_000_000

_PIECE = "doc_id long, start long, length int, doc_tokens long, ids binary, part int, rank long"


def _add(patterns: dict[tuple[int, ...], int], pattern: tuple[int, ...], count: int) -> None:
    patterns[pattern] = patterns.get(pattern, 0) + count


def pack_histogram(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths, longest first) and how many sequences follow each.

    Shortest pack first: every length goes to the open pattern with the most room.
    """
    by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and (room := max((r for r, patterns in by_room.items() if patterns), default=0)) >= length:
            pattern, count = by_room[room].popitem()
            taken = min(count, left)
            if count > taken:
                by_room[room][pattern] = count - taken
            _add(by_room[room - length], (*pattern, length), taken)
            left -= taken
        # New packs hold the length as often as it fits; the last one may hold fewer.
        fits = size // length
        for times, packs in ((fits, left // fits), (left % fits, 1)):
            if times and packs:
                _add(by_room[size - times * length], (length,) * times, packs)
    return [(pattern, count) for patterns in by_room.values() for pattern, count in patterns.items()]


def plan_sequences(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int | None]]:
    """Where the tails of each length go: rows (length, first rank, end rank, sequence, offset, stream).

    Ranks from first to end (exclusive) of a length go to consecutive sequences from
    ``sequence`` on, at ``offset``; with ``stream`` set they lie end to end from that
    position of a run of sequences that begins at ``sequence``.
    """
    ranks: dict[int, int] = defaultdict(int)
    plan: list[tuple[int, int, int, int, int, int | None]] = []
    loose: dict[int, int] = defaultdict(int)
    sequence = 0
    for pattern, count in sorted(pack_histogram(histogram, size), reverse=True):
        if size - sum(pattern) > MAX_PADDING * size:
            for length in pattern:
                loose[length] += count
            continue
        offset = 0
        for length in pattern:
            plan.append((length, ranks[length], ranks[length] + count, sequence, offset, None))
            ranks[length] += count
            offset += length
        sequence += count
    position = 0
    for length, count in sorted(loose.items(), reverse=True):
        plan.append((length, ranks[length], ranks[length] + count, sequence, 0, position))
        ranks[length] += count
        position += length * count
    return plan


def _pieces(docs: DataFrame, tokenizer_path: str, end_id: int, size: int) -> DataFrame:
    """Documents cut at multiples of ``size``; ``rank`` counts a task's pieces of one length."""

    def cut(batches):
        from pyspark import TaskContext

        tokens = encoder(tokenizer_path)
        end = np.array([end_id], dtype="<u4").tobytes()
        part = TaskContext.get().partitionId()
        seen = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = tokens.encode(text) + end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    length = len(piece) // 4
                    rows.append((doc_id, at // 4, length, len(ids) // 4, piece, part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids", "part", "rank"]).astype(
                {"doc_id": "Int64"}
            )

    return docs.mapInPandas(cut, _PIECE)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and pack them into sequences of ``size`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps from 0). Every id is
    in exactly one piece. A null or empty text is a document of the end id alone; repeated
    rows and null ids are packed like others; an empty table gives no rows. Other columns of
    ``docs`` are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = materialize(_pieces(rows, tokenizer_path, end_id, size))
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_sequences(histogram, size),
        "length int, first_rank long, end_rank long, sequence long, at int, stream long",
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    if offsets.count() <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    ranked = pieces.join(offsets, ["part", "length"]).withColumn("rank", F.col("before") + F.col("rank"))
    # The plan has a few rows per length, however large the corpus is.
    placed = ranked.join(F.broadcast(plan), "length").where(
        (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    )
    nth = F.col("rank") - F.col("first_rank")
    position = F.col("stream") + nth * F.col("length")
    here = (F.lit(size) - F.pmod(position, F.lit(size))).cast("int")  # room to the next border
    border = F.floor(position / size)
    spot = lambda skip, length, sequence, at: F.struct(
        skip.cast("int").alias("skip"), length.cast("int").alias("length"), sequence.cast("long").alias("sequence_id"), at.cast("long").alias("offset")
    )
    whole = F.array(spot(F.lit(0), F.col("length"), F.col("sequence") + nth, F.col("at")))
    first = spot(F.lit(0), F.least(here, F.col("length")), F.col("sequence") + border, F.pmod(position, F.lit(size)))
    second = spot(here, F.col("length") - here, F.col("sequence") + border + 1, F.lit(0))
    laid = F.when(F.col("length") > here, F.array(first, second)).otherwise(F.array(first))
    spots = placed.select("*", F.explode(F.when(F.col("stream").isNull(), whole).otherwise(laid)).alias("spot"))
    return spots.select(
        "doc_id",
        (F.col("start") + F.col("spot.skip")).alias("start"),
        F.col("spot.length").cast("long").alias("length"),
        F.expr("substring(ids, spot.skip * 4 + 1, spot.length * 4)").alias("ids"),
        "doc_tokens",
        "spot.sequence_id",
        "spot.offset",
    )
