"""Ranked lexical search over whole texts, exact, without scoring every document.

Documents are first reduced to how often they hold the queries' terms. Blocks of them are then
searched on their own, and the blocks' best documents are merged. In a block every term has a
posting list in ascending document order, with a sparse table that gives the list's largest
impact between any two places. A query begins with the interval of all documents. The sum of its
terms' largest impacts in an interval bounds every score there. Intervals are taken best bound
first and split at the document where the strongest term has its largest impact: that document is
scored, and both sides go on as intervals with bounds of their own. What can't reach the best
documents found so far is never opened.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.ordering import materialize

#: Postings that one block holds at most (a longer document is a block of its own).
BLOCK_POSTINGS = 1 << 20
#: Characters of query text that are searched for at a time; more take further passes.
QUERY_CHARS = 5_000_000
#: Bytes of text taken apart at a time.
_CHUNK = 1 << 20
#: Intervals opened together.
_BATCH = 128

#: Letters, digits and everything beyond ASCII make up terms; A-Z count as a-z.
_FOLDED = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term occurs in a text."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED)
    counts: Counter[bytes] = Counter()
    at = 0
    while at < len(data):
        end = data.find(b" ", at + _CHUNK)
        end = len(data) if end < 0 else end
        counts.update(data[at:end].split())
        at = end
    return counts


class Postings:
    """The posting lists of a block of documents, each with a range-maximum table.

    ``document`` and ``impact`` belong to one posting each, ordered by term and document. The
    tables of all lists lie side by side: row k holds the place of the largest of the 2**k
    impacts from every place on.
    """

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, documents: int):
        self.keys = term.astype(np.int64) << 32 | document
        self.document, self.impact, self.documents = document, impact, documents
        longest = int(np.bincount(term).max(initial=0))
        table, width = [np.arange(len(term), dtype=np.int32)], 1
        while 2 * width <= longest:
            left, right = table[-1], np.concatenate([table[-1][width:], table[-1][-width:]])
            table.append(np.where(impact[right] > impact[left], right, left))
            width *= 2
        self.table = np.stack(table)

    def _bounds(self, weight: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals (one column each) the largest possible score and the document to split at."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1] - 1
        last = max(len(self.keys) - 1, 0)
        one = self.table[level, np.minimum(low, last)]
        two = self.table[level, np.minimum(np.maximum(high - (1 << level), 0), last)]
        place = np.where(self.impact[two] > self.impact[one], two, one)
        share = np.where(size > 0, self.impact[place] * weight[:, None], 0)
        strongest = share.argmax(0)
        return share.sum(0), self.document[place[strongest, np.arange(place.shape[1])]]

    def best(self, term: np.ndarray, weight: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``keep`` documents with the largest scores above 0, and the scores; equal scores in document order."""
        documents, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        base = term.astype(np.int64)[:, None] << 32
        # Per interval: its first document, and per term its first and last place in the list.
        first = np.zeros(1, dtype=np.int64)
        low, high = np.searchsorted(self.keys, base), np.searchsorted(self.keys, base + self.documents)
        bound, split = self._bounds(weight, low, high)
        while True:
            if len(scores) == keep:
                useful = (bound > scores[-1]) | ((bound == scores[-1]) & (first < documents[-1]))
            else:
                useful = bound > 0
            if not useful.any():
                return documents, scores
            first, low, high, bound, split = first[useful], low[:, useful], high[:, useful], bound[useful], split[useful]
            order = np.argpartition(-bound, _BATCH) if len(bound) > _BATCH else np.arange(len(bound))
            now, later = order[:_BATCH], order[_BATCH:]
            at = np.searchsorted(self.keys, base + split[now])
            inside = at < high[:, now]
            there = inside & (self.document[np.where(inside, at, 0)] == split[now])
            score = (np.where(there, self.impact[np.where(there, at, 0)], 0) * weight[:, None]).sum(0)
            documents, scores = np.concatenate([documents, split[now]]), np.concatenate([scores, score])
            top = np.lexsort((documents, -scores))[:keep]
            documents, scores = documents[top], scores[top]
            sides = np.concatenate([low[:, now], at + there], axis=1), np.concatenate([at, high[:, now]], axis=1)
            new_bound, new_split = self._bounds(weight, *sides)
            first = np.concatenate([first[later], first[now], split[now] + 1])
            low, high = (np.concatenate([old[:, later], new], axis=1) for old, new in zip((low, high), sides))
            bound, split = np.concatenate([bound[later], new_bound]), np.concatenate([split[later], new_split])


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and how often it holds those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            length, size, term, times = [], [0], [], []
            for text in batch["text"]:
                counts = term_counts(text.as_py())
                length.append(counts.total())
                here = [word for word in counts if word in known]
                term += [known[word] for word in here]
                times += [counts[word] for word in here]
                size.append(len(term))
            lists = (pa.ListArray.from_arrays(pa.array(size, pa.int32()), pa.array(x, pa.int32())) for x in (term, times))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(length, pa.int64()), *lists], names=["doc_id", "length", "term", "times"]
            )

    return docs.mapInArrow(count, "doc_id long, length long, term array<int>, times array<int>")


def _block_search(counted: DataFrame, queries, weights: np.ndarray, documents: int, terms: int, keep: int) -> DataFrame:
    """The best documents of every block for every query: ``nth`` query, ``item_id``, ``doc_id``, ``score``."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def search(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by("doc_id")
        lists = rows["term"].combine_chunks()
        document = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        term, times = lists.flatten().to_numpy(), rows["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        length_part = 100 - 25 + 25 * rows["length"].to_numpy() * documents // terms
        impact = 1_000_000_000 * times // (1000 * times + 12 * length_part[document])
        order = np.lexsort((document, term))
        postings = Postings(term[order], document[order], impact[order], len(lists))
        doc_id, out = rows["doc_id"].to_numpy(), []
        own_queries, weight = shared.value
        for nth, item_id, own, repeats in own_queries:
            found, scores = postings.best(own, weight[own] * repeats, keep)
            out += [(nth, item_id, int(d), int(s)) for d, s in zip(doc_id[found], scores)]
        columns = list(zip(*out)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["nth", "item_id", "doc_id", "score"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch["term"].flatten())
            if size >= BLOCK_POSTINGS:
                yield search(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield search(pa.Table.from_batches(held))

    listed = counted.where(F.col("doc_id").isNotNull() & (F.size("term") > 0))
    return listed.mapInArrow(blocks, "nth long, item_id long, doc_id long, score long")


def ranked_documents(
    docs: DataFrame,
    items: DataFrame,
    keep: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``keep`` documents that match each item's text best, over all documents.

    A term's weight falls with the number of documents that hold it. Its impact in a document
    rises with its occurrences there, less so in long documents, and a score sums weight times
    impact over the item's terms, repeats included.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0); equal scores in
    ascending order of ids. Null and empty texts have no term: such documents count nowhere and
    such items have no rows. A repeated item is answered again, a repeated document is another
    document. Documents without an id count in the statistics but are not listed. Empty tables
    give an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    parts = int((asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS) + 1
    found, nth = None, 0
    for part in range(parts):
        own = asked.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part) if parts > 1 else asked
        vocabulary: dict[bytes, int] = {}
        queries = []
        for item_id, text in own.collect():  # about ``QUERY_CHARS`` of text
            counts = term_counts(text)
            if counts:
                places = np.array([vocabulary.setdefault(word, len(vocabulary)) for word in counts])
                queries.append((nth, item_id, places, np.array(list(counts.values()))))
                nth += 1
        counted = materialize(_counted(rows, vocabulary))
        documents, terms = counted.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
        held = np.zeros(len(vocabulary), dtype=np.int64)
        for term, n in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], dtype=np.int64)
        here = _block_search(counted, queries, weights, documents, terms or 1, keep)
        found = here if found is None else found.unionByName(here)
    order = Window.partitionBy("nth").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return ranked.select("item_id", "rank", "doc_id", "score")
