"""Near-duplicate protein sequences, found by the segments that edits leave unchanged.

Sequences are normalized (white space removed, upper-cased) and identical ones are
collapsed first. A sequence is cut into ``max_edits + 1`` segments: up to ``max_edits``
edits leave at least one of them unchanged, at one of the few places that
:func:`segment_places` lists. So an equality join on (length, segment number, segment) is
complete, and unrelated sequences rarely meet. An exact edit distance decides. Pairs are reported between distinct
sequences, with how many proteins share each, so a sequence carried by many proteins
does not multiply into all protein pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import normalize_sequence
from assaylake.operators.ordering import materialize


def distinct_sequences(records: DataFrame) -> DataFrame:
    """(seq_id, seq, group_id, last_id, n_proteins): one row per distinct normalized sequence."""
    pairs = (
        records.where(F.col("protein_id").isNotNull())
        .select("protein_id", normalize_sequence("sequence").alias("seq"))
        .where(F.col("seq").isNotNull())
        .distinct()
    )
    return pairs.groupBy("seq").agg(
        F.min("protein_id").alias("group_id"), F.max("protein_id").alias("last_id"), F.count(F.lit(1)).alias("n_proteins")
    ).withColumn("seq_id", F.xxhash64("seq"))


def segment_places(max_edits: int) -> list[tuple[int, int, int]]:
    """Where a sequence may hold an unchanged segment of one that is no longer than itself.

    Lists (residues that the other sequence is shorter by, segment number, shift of the segment).
    Count the edits up to each segment's end, and take the first segment ``n`` (from 0) where they
    are no more than ``n``: it has no edit itself, exactly ``n`` lie before it and at most
    ``max_edits - n`` behind it. So it is shifted by at most ``n`` seen from the start, and by at
    most ``max_edits - n`` seen from the end.
    """
    return [
        (less, n, shift)
        for less in range(max_edits + 1)
        for n in range(max_edits + 1)
        for shift in range(max(-n, less - max_edits + n), min(n, less + max_edits - n) + 1)
    ]


def _segment(text: Column, size: Column, length: Column, number: Column, parts: int, shift: Column) -> Column:
    """Hash of the piece of ``text`` (of ``size``) where a sequence of ``length`` has its segment, moved by ``shift``."""
    start = F.floor(number * length / parts)
    piece_size = F.floor((number + 1) * length / parts) - start
    inside = (length >= 0) & (start + shift >= 0) & (start + shift + piece_size <= size)
    piece = F.substring(text, (start + shift + 1).cast("int"), piece_size.cast("int"))
    return F.when(inside, F.xxhash64(length.cast("long"), number.cast("long"), piece))


def near_duplicate_pairs(records: DataFrame, max_edits: int = 5) -> DataFrame:
    """Pairs of distinct sequences within ``max_edits`` edits of each other.

    Each sequence is named by its smallest protein id, or by its largest where both would
    have the same name; two versions of a single protein are no pair.
    """
    seqs = materialize(distinct_sequences(records).withColumn("length", F.length("seq")))
    parts, seq, size = max_edits + 1, F.col("seq"), F.col("length")
    own = F.transform(F.sequence(F.lit(0), F.lit(max_edits)), lambda n: _segment(seq, size, size, n, parts, F.lit(0)))
    places = F.array(*[F.struct(*[F.lit(x).alias(k) for k, x in zip(("less", "number", "shift"), place)]) for place in segment_places(max_edits)])
    near = F.transform(places, lambda p: _segment(seq, size, size - p["less"], p["number"], parts, p["shift"]))
    left = seqs.select(F.col("seq_id").alias("a"), F.explode(own).alias("segment"))
    right = seqs.select(F.col("seq_id").alias("b"), F.explode(F.array_distinct(near)).alias("segment"))
    met = left.join(right, "segment").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    one, other = (seqs.select(*[F.col(c).alias(f"{c}_{x}") for c in seqs.columns]) for x in "ab")
    pairs = met.join(one, F.col("a") == F.col("seq_id_a")).join(other, F.col("b") == F.col("seq_id_b"))
    edits = F.levenshtein("seq_a", "seq_b", max_edits)  # -1 beyond the threshold
    same = F.col("group_id_a") == F.col("group_id_b")
    alone_b = F.col("group_id_b") == F.col("last_id_b")
    name_a = F.when(same & alone_b, F.col("last_id_a")).otherwise(F.col("group_id_a"))
    name_b = F.when(same & ~alone_b, F.col("last_id_b")).otherwise(F.col("group_id_b"))
    side = lambda x, name: F.struct(name.alias("protein"), F.col(f"n_proteins_{x}").alias("n"), F.col(f"length_{x}").alias("length"))
    found = pairs.select(edits.alias("edit_distance"), side("a", name_a).alias("x"), side("b", name_b).alias("y"))
    found = found.where("edit_distance >= 0 AND x.protein != y.protein")
    ordered = found.select("edit_distance", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
    closest = ordered.groupBy(F.col("x.protein").alias("protein_a"), F.col("y.protein").alias("protein_b")).agg(
        F.min(F.struct("edit_distance", "x", "y")).alias("best")
    )
    return closest.select(
        "protein_a",
        "protein_b",
        F.col("best.x.n").alias("n_proteins_a"),
        F.col("best.y.n").alias("n_proteins_b"),
        F.col("best.x.length").alias("length_a"),
        F.col("best.y.length").alias("length_b"),
        F.col("best.edit_distance").alias("edit_distance"),
    )
