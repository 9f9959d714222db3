"""Chat transcripts for training, in DataFrame operations only.

Chat services log a conversation again after every turn, so a log holds many conversations
that are merely the beginning of longer ones. Each turn gets a rolling hash of the
conversation up to it. A conversation whose last hash is also the hash of a proper beginning
of another one is a snapshot and is dropped by an anti-join; of equal conversations the one
with the smallest id stays. What remains is rendered as one text per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
#: Role of turns that name none.
DEFAULT_ROLE = "user"


def _turns(conversations: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return conversations.select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.nullif(F.trim(F.lower(F.col(role_col))), F.lit("")), F.lit(DEFAULT_ROLE)).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).where("conv_id IS NOT NULL")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn of a conversation: its place and the hash of all turns up to it.

    Every turn is hashed with its place; combining the hashes by exclusive or makes the next
    prefix's hash follow from the last one in a single running aggregate. Two independent
    hashes together have 128 bits.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    content = turns.select("conv_id", "turn", "role", F.unhex(F.md5("text")).alias("content")).distinct()
    placed = content.withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high, low = F.xxhash64("place", "role", "content"), F.xxhash64("content", "role", "place", F.lit("low"))
    return placed.select(
        "conv_id",
        "place",
        F.bit_xor(high).over(so_far).alias("high"),
        F.bit_xor(low).over(so_far).alias("low"),
        F.lead("place").over(order).isNull().alias("is_last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_copies`` of conversations that begin no longer one."""
    hashes = prefix_hashes(turns)
    key = ["place", "high", "low"]
    whole = hashes.where("is_last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    beginnings = hashes.where("NOT is_last").select(*key).distinct()
    return whole.join(beginnings, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "n_copies")


def _escaped(text: Column) -> Column:
    """Text that cannot be taken for a turn's border: markers lose their first bar."""
    for marker in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("|", "", 1)))
    return text


def format_chats(
    conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One training text per maximal conversation.

    Returns ``conv_id``, ``n_turns``, ``n_copies`` (conversations with the same turns) and
    ``text``: the turns in order, each between a start marker with its role and an end
    marker. Turns are ordered by number (null first), then role and text hash; a repeated row
    counts once. A missing role is ``user``, a null text is empty, and rows without a
    conversation id belong to no conversation and are left out. Markers inside texts are
    escaped. An empty table gives no rows. Other columns of ``conversations`` are ignored.
    """
    turns = _turns(conversations, conv_col, turn_col, role_col, text_col)
    kept = maximal_conversations(turns)
    rendered = F.concat(F.lit(TURN_START), "role", F.lit("\n"), _escaped(F.col("text")), F.lit(TURN_END + "\n"))
    line = F.struct("turn", "role", F.unhex(F.md5("text")).alias("content"), rendered.alias("line"))
    return (
        turns.join(kept, "conv_id")
        .groupBy("conv_id", "n_turns", "n_copies")
        .agg(F.sort_array(F.collect_set(line)).alias("turns"))
        .select("conv_id", "n_turns", "n_copies", F.array_join("turns.line", "").alias("text"))
    )
