"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds 64 bits, one per bit of the hashed word shingles: set when more than
half of the hashes have it. Documents are linked when their fingerprints differ in at most
``max_bits`` bits (4 by default).

Links come from an inverted index over the fingerprints' bytes and their positions. Four
differing bits touch at most four of the eight bytes, so linked fingerprints share at least
four positional bytes: the guaranteed minimum. A single byte has only 256 values, and its
posting lists would hold a fixed share of the corpus, so a posting is keyed by three
positional bytes at once; ``byte_triples`` lists the 20 triples of positions of which every
set of four positions contains one. Within a posting list the shared positional bytes of
each pair are tallied, pairs that reach the minimum are kept, and their bits are compared.

Equal fingerprints are one entry of the index, so exact copies cost nothing. A posting list
hands on the edges of a spanning forest, never all of its pairs, and lists beyond
``BLOCK`` entries are dealt out as pairs of blocks to tasks of bounded size.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from assaylake.llm.components import connected_components
from assaylake.operators.ordering import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints that one comparison holds at a time.
BLOCK = 1 << 15
#: Bytes of text hashed at a time, so that a very long text needs no more memory.
_CHUNK = 1 << 20
_SEED = 42


def byte_triples() -> list[tuple[int, int, int]]:
    """Triples of the eight byte positions such that any four positions contain one.

    The positions form three rings of groups; a triple lies inside a group or takes two
    positions of a group and one of the next.
    """
    groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
    inside = [t for g in groups for t in combinations(g, 3)]
    across = [(*two, one) for i, g in enumerate(groups) for two in combinations(g, 2) for one in groups[(i + 1) % 3]]
    return inside + across


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text; zero when it is null or has no word.

    A-Z are lower-cased, words are separated by the ASCII white-space characters, shingles
    are counted as often as they occur, and a text with fewer words than a shingle is one
    shingle.
    """
    from xxhash import xxh64_intdigest

    data = (text or "").encode("utf-8", "surrogatepass").lower()
    ones, total, at, carry = np.zeros(64, dtype=np.int64), 0, 0, []
    while at < len(data) or (at == 0 and not data):
        end = at + _CHUNK
        while end < len(data) and data[end : end + 1] not in b" \t\n\r\x0b\x0c":
            end += 1  # to the next white space: words are never cut
        words = carry + data[at:end].split()
        last, at = end >= len(data), end
        if len(words) >= shingle_words:
            runs = zip(*(words[i:] for i in range(shingle_words)))
        elif last and words and not total:
            runs = [words]
        else:
            runs = []
        hashes = np.array([xxh64_intdigest(b" ".join(run), _SEED) for run in runs], dtype="<u8")
        for i in range(0, len(hashes), 1 << 14):
            part = hashes[i : i + (1 << 14)]
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
        carry = words[max(0, len(words) - shingle_words + 1) :] if shingle_words > 1 else []
        if last:
            break
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0]) if total else 0


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""

    @pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), bits(F.col(text_col)).alias("bits"))


def link_block(bits: np.ndarray, max_bits: int, fresh_from: int = 0) -> list[tuple[int, int]]:
    """Edges that connect all linked fingerprints of one posting list, as positions in it.

    Walks from an unvisited fingerprint to all its neighbours, theirs, and so on; what is
    visited leaves the list, so a dense group is done after a few comparisons. Of pairs, the
    shared positional bytes are tallied first; only pairs with the guaranteed minimum have
    their bits compared.
    """
    edges: list[tuple[int, int]] = []
    least_shared = 8 - max_bits
    open_ = np.arange(len(bits))
    while len(open_) > 1:
        queue, open_ = [open_[0]], open_[1:]
        while queue and len(open_):
            at = queue.pop()
            other = bits[open_] ^ bits[at]
            shared = (other.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = shared >= least_shared
            near[near] = np.bitwise_count(other[near]) <= max_bits
            found = open_[near]
            edges.extend((int(at), int(x)) for x in found)
            queue.extend(found)
            open_ = open_[~near]
    return edges


def _links(postings: DataFrame, max_bits: int) -> DataFrame:
    """Edges within runs of equal ``posting`` of a partition sorted by it."""

    def link(batches):
        import pyarrow as pa

        def edges_of(keys, bits, last):
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], dtype=int)
            ends = np.r_[starts[1:], len(keys)].astype(int)
            keep = 0 if last or not len(starts) else int(starts[-1])
            done = ends <= (len(keys) if last else keep)
            starts, ends = starts[done], ends[done]
            size = ends - starts
            two = starts[size == 2]
            near = np.bitwise_count(bits[two] ^ bits[two + 1]) <= max_bits
            out = [(bits[two[near]], bits[two[near] + 1])]
            for a, b in zip(starts[size > 2], ends[size > 2]):
                run = np.unique(bits[a:b])
                pairs = np.array(link_block(run, max_bits), dtype=int).reshape(-1, 2)
                out.append((run[pairs[:, 0]], run[pairs[:, 1]]))
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*out))
            table = pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
            return table, keys[keep:] if not last else keys[:0], bits[keep:] if not last else bits[:0]

        keys, bits = np.array([], dtype=np.int64), np.array([], dtype=np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            bits = np.concatenate([bits, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            table, keys, bits = edges_of(keys, bits, False)
            if table.num_rows:
                yield table
        table, _, _ = edges_of(keys, bits, True)
        yield table

    return postings.mapInArrow(link, "a long, b long")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct ``bits``. Supports up to four differing bits.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the byte index guarantees links of at most 4 differing bits")
    byte = [F.shiftrightunsigned("bits", 8 * i).bitwiseAND(F.lit(255)) for i in range(8)]
    keys = [
        F.lit(n << 24) + F.shiftleft(byte[i], 16) + F.shiftleft(byte[j], 8) + byte[k]
        for n, (i, j, k) in enumerate(byte_triples())
    ]
    postings = prints.select(F.explode(F.array(*keys)).alias("posting"), "bits")
    lists = postings.groupBy("posting").agg(F.count(F.lit(1)).alias("n"))
    large = lists.where(F.col("n") > BLOCK).select("posting", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    plain = postings.join(large, "posting", "left")
    # A long list becomes blocks, and every pair of blocks a list of its own.
    block = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda x: F.xxhash64("posting", F.least(x, block), F.greatest(x, block)),
    )
    dealt = plain.select(
        F.explode(F.when(F.col("blocks").isNull(), F.array(F.xxhash64("posting"))).otherwise(pairs)).alias("posting"), "bits"
    )
    return _links(dealt.repartition("posting").sortWithinPartitions("posting"), max_bits)


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``: the
    smallest id reachable over links, the document's own when it has none. Null and empty
    texts have fingerprint zero and are linked like any other. A repeated row comes back as
    often as it is given. A row without an id gets a null group unless its fingerprint's
    group has one. Other columns of ``docs`` are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct.select("bits"), max_bits), "a", "b")
    labelled = distinct.join(groups, distinct.bits == groups.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_bits = labelled.join(smallest, "component").select("bits", "component_id")
    return prints.join(by_bits, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
