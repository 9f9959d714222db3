"""Token files: concatenated token ids whose document boundaries are Elias-Fano coded.

A dataset holds blocks of consecutive documents in ascending id order, one Parquet row per
block, so any storage Spark can write serves and a retried task replaces its own output.
A block's row holds

* ``ids``: the ids of its documents, one after the other, little-endian, 2 or 4 bytes each;
* ``doc_ids``: the documents in that order;
* ``boundaries``: the end of each document in ``ids``, Elias-Fano coded: the low bits of
  all ends packed side by side, the high bits as a bit vector with one set bit per
  document, and the position of every ``SELECT_STEP``-th set bit, so one document's offset
  is found without decoding the others. That takes about two bits per document plus the
  low bits, against 64 for a table of offsets;
* ``part`` and ``part_start``: the range partition the block belongs to and the ids in
  front of it there, from which readers derive its place in the whole dataset.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.llm.encoding import encoder

#: A block is closed once it holds this many ids; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 20
SELECT_STEP = 64

_BOUNDARIES = "struct<n: int, low_bits: int, low: binary, high: binary, select: binary>"
_BLOCK = f"part int, part_start long, n_tokens long, width int, doc_ids array<long>, ids binary, boundaries {_BOUNDARIES}"


@dataclass
class Boundaries:
    """A non-decreasing sequence of ends in Elias-Fano form."""

    n: int
    low_bits: int
    low: bytes
    high: bytes
    select: bytes

    @classmethod
    def of(cls, ends: np.ndarray) -> Boundaries:
        ends = np.asarray(ends, dtype=np.int64)
        n = len(ends)
        low_bits = max(0, int(ends[-1] // n).bit_length() - 1) if n else 0
        lows = (ends[:, None] >> np.arange(low_bits)) & 1
        ones = (ends >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        return cls(
            n,
            low_bits,
            np.packbits(lows.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            ones[::SELECT_STEP].astype("<u4").tobytes(),
        )

    def end(self, i: int) -> int:
        """End of document ``i``: where the next one starts."""
        at = int(np.frombuffer(self.select, "<u4")[i // SELECT_STEP])
        left = i % SELECT_STEP
        if left:  # scan on behind the sampled set bit
            byte, skip = divmod(at + 1, 8)
            while True:
                bits = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8, 1, byte), bitorder="little")[skip:])
                if len(bits) >= left:
                    at = byte * 8 + skip + int(bits[left - 1])
                    break
                left, byte, skip = left - len(bits), byte + 1, 0
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return ((at - i) << self.low_bits) | (window >> first % 8) & ((1 << self.low_bits) - 1)

    def ends(self) -> np.ndarray:
        """All ends at once."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        lows = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.n * self.low_bits]
        low = lows.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones - np.arange(self.n)) << self.low_bits) | low


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, end each document with ``end_id`` and write token files to ``path``.

    Documents are written in ascending id order (null ids first; repeated ids side by side).
    A null or empty text is a document of the end id alone; an empty table gives a dataset
    without blocks. ``path`` must not exist yet. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def blocks(batches):
        from pyspark import TaskContext

        tokens = encoder(tokenizer_path)
        width = 2 if max(tokens.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], dtype="<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        size = 0

        def block():
            ends = np.cumsum([len(x) // 4 for x in ids])
            data = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes()
            row = [part, before, size, width, list(doc_ids), data, vars(Boundaries.of(ends))]
            return pd.DataFrame([row], columns=["part", "part_start", "n_tokens", "width", "doc_ids", "ids", "boundaries"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                ids.append(tokens.encode(text) + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, size = before + size, 0
                    doc_ids.clear()
                    ids.clear()
        if ids:
            yield block()

    ordered.mapInPandas(blocks, _BLOCK).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files at ``path``, with its ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it in the dataset),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    stored = spark.read.schema(_BLOCK).parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition, so its size is bounded by the number of write tasks.
    starts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    placed = stored.join(F.broadcast(starts), "part").select(
        (F.col("before") + F.col("part_start")).alias("first"), "width", "doc_ids", "ids", "boundaries"
    )

    def documents(batches):

        for batch in batches:
            for row in batch.itertuples(index=False):
                b = row.boundaries
                ends = Boundaries(b["n"], b["low_bits"], b["low"], b["high"], b["select"]).ends()
                starts = np.r_[0, ends[:-1]]
                ids = np.frombuffer(row.ids, f"<u{row.width}").astype("<u4")
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], dtype="Int64"),
                        "start": row.first + starts,
                        "n_tokens": ends - starts,
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)],
                    }
                )

    return placed.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")
