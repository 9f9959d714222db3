"""Finding benchmark passages in documents, also when they were edited.

Every ``WINDOW`` characters of a benchmark item are a window, wherever they begin. By the
q-gram lemma, a stretch of text within ``k`` edits of a window of ``m`` characters shares at
least ``m + 1 - q * (k + 1)`` of its q-grams with it, all of them near one diagonal (position
in the document less position in the item). So the shared q-grams are gathered per item in
overlapping bands of diagonals, windows that hold enough of them are kept, and an alignment
restricted to the band tells which of these really are within the edit budget.

Documents are scanned where they lie; only the index of the benchmark travels. A benchmark
beyond ``INDEX_CHARS`` characters is worked through in parts of at most about that size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
WINDOW = 80
#: Edits allowed per character of a window.
EDIT_SHARE = 0.1
#: Diagonals per band; neighbouring bands overlap by half.
BAND = 32
#: Characters of benchmark text per index, and of document text scanned at a time.
INDEX_CHARS = 20_000_000
SCAN_CHARS = 1 << 20

_FILTER_BITS = 22
#: Slots that count the shared q-grams of an item's half-bands, and how far apart those of neighbours are.
_BAND_SLOTS = 1 << 18
_BAND_STEP = 40_503
#: Windows in a row that are aligned together.
_STRETCH = 1 << 11
_BASE = 0x9E3779B97F4A7C15
#: Null characters between documents: more than any edit budget, so nothing matches across.
_GAP = "\0" * 16


def normalised(text: str | None) -> str:
    """Lower case, with one space for every run of white space."""
    return " ".join(text.lower().split()) if text else ""


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` characters from every position on."""
    value, width, base = codes.astype(np.uint64), 1, _BASE
    while width < Q:
        value = value[:-width] * np.uint64(base) + value[width:]
        base, width = base * base % (1 << 64), width * 2
    return value


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(_BASE)) >> np.uint64(64 - _FILTER_BITS)


@dataclass
class BenchmarkIndex:
    """A part of the benchmark, its items laid end to end, and where each q-gram occurs in it."""

    ids: list
    codes: np.ndarray  # the characters of all items
    item: np.ndarray  # per character: position of its item in ``ids``
    begin: np.ndarray  # per item: its place in ``codes``
    end: np.ndarray
    length: np.ndarray  # per item: characters that must match
    budget: np.ndarray  # edits allowed in them
    bound: np.ndarray  # q-grams that must be shared
    grams: np.ndarray  # sorted q-gram hashes, each with a place in ``codes``
    place: np.ndarray
    present: np.ndarray  # by hash prefix: whether any q-gram has it

    @classmethod
    def of(cls, items: list[tuple[object, str | None]]) -> BenchmarkIndex:
        texts = [(item_id, normalised(text)) for item_id, text in items]
        texts = [(item_id, text) for item_id, text in texts if len(text) >= Q]
        size = np.array([len(text) for _, text in texts], dtype=np.int64)
        end = np.cumsum(size)
        codes, item = _codes("".join(text for _, text in texts)), np.repeat(np.arange(len(texts)), size)
        length = np.minimum(size, WINDOW)
        budget = np.minimum((length * EDIT_SHARE).astype(np.int64), (length - Q) // Q)
        grams = _grams(codes)
        place = np.flatnonzero(np.arange(len(grams)) + Q <= end[item[: len(grams)]])
        grams = grams[place]
        order = np.argsort(grams, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, dtype=bool)
        present[_slot(grams)] = True
        bound = length + 1 - Q * (budget + 1)
        ids = [item_id for item_id, _ in texts]
        return cls(ids, codes, item, end - size, end, length, budget, bound, grams[order], place[order], present)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Matching windows in a run of characters: rows (item, start, end, edits)."""
        none = np.zeros((0, 4), dtype=np.int64)
        if len(codes) < Q or not len(self.grams):
            return none
        grams = _grams(codes)
        likely = self.present[_slot(grams)]
        # No window can reach its bound where fewer q-grams than the least bound are around.
        around = np.concatenate([[0], np.cumsum(likely)])
        reach = WINDOW + BAND
        at = np.flatnonzero(likely)
        low, high = np.maximum(at - reach, 0), np.minimum(at + reach, len(grams))
        at = at[around[high] - around[low] >= self.bound.min()]
        first = np.searchsorted(self.grams, grams[at], "left")
        times = np.searchsorted(self.grams, grams[at], "right") - first
        at, first, times = at[times > 0], first[times > 0], times[times > 0]
        if not len(at):
            return none
        place = self.place[np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())]
        # Twice as many half-bands as bands: every diagonal counts for the two it lies in.
        half = (np.repeat(at, times) - place + len(self.codes)) // (BAND // 2) + 1
        keys = self._in_full_bands(half, place)
        band, place = keys >> 40, keys & (1 << 40) - 1
        item = self.item[place]
        # A window reaches its bound where so many shared q-grams in a row fit into it.
        last = np.arange(len(keys)) + self.bound[item] - 1
        real = last < len(keys)
        last = np.where(real, last, 0)
        room = self.length[item] - Q
        enough = real & (band[last] == band) & (item[last] == item) & (place[last] - place <= room)
        low = np.maximum(place[last] - room, self.begin[item])[enough]
        high = np.minimum(place, self.end[item] - self.length[item])[enough]
        band, item = band[enough], item[enough]
        if not len(low):
            return none
        # Neighbouring windows share their characters, so they are aligned as one stretch.
        apart = (band[1:] != band[:-1]) | (item[1:] != item[:-1]) | (low[1:] > high[:-1] + WINDOW)
        begin = np.flatnonzero(np.concatenate([[True], apart]))
        low, high = low[begin], high[np.concatenate([begin[1:], [len(high)]]) - 1]
        diagonal = (band[begin] - 1) * (BAND // 2) - len(self.codes)
        pieces = (high - low) // _STRETCH + 1
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        low, high, diagonal = (np.repeat(x, pieces) for x in (low, high, diagonal))
        low = low + nth * _STRETCH
        high = np.minimum(high, low + _STRETCH - 1)
        group = np.cumsum(high - low + WINDOW) // (8 * _STRETCH)
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(low)]
        return np.concatenate([self._align(codes, low[a:b], high[a:b], diagonal[a:b]) for a, b in zip(cuts, cuts[1:])])

    def _in_full_bands(self, half: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Sorted keys (band, place) of the shared q-grams, once each, in the two bands of each half-band.

        Most bands hold too few of an item's q-grams for any window; those are left out before the
        sort. Bands are counted in a bounded number of slots; one shared by several is only fuller.
        """
        item = self.item[place]
        slot, bound = half * _BAND_STEP + item, self.bound[item]
        count = np.bincount(slot & _BAND_SLOTS - 1, minlength=_BAND_SLOTS)
        own, above, below = (count[slot + step & _BAND_SLOTS - 1] for step in (0, _BAND_STEP, -_BAND_STEP))
        upper, lower = own + above >= bound, own + below >= bound
        keys = np.sort(np.concatenate([half[upper] << 40 | place[upper], half[lower] - 1 << 40 | place[lower]]))
        return keys[np.diff(keys, prepend=-1) > 0]

    def _align(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Align the windows that begin from ``low`` to ``high`` along ``BAND`` diagonals from ``diagonal`` on."""
        size = high - low + WINDOW
        begin = np.repeat(np.cumsum(size) - size, size)
        at = np.repeat(low, size) + np.arange(size.sum()) - begin
        item = np.repeat(self.item[low], size)
        place = at + np.repeat(diagonal, size) + np.arange(BAND)[:, None]
        differs = codes.take(place, mode="clip") != self.codes.take(at, mode="clip")
        differs |= (place < 0) | (place >= len(codes))
        # A short item is filled up with characters that equal any other.
        differs = (differs & (at < self.end[item])).view(np.uint8)
        cost = np.zeros((BAND, len(at) - WINDOW + 1), dtype=np.uint8)
        for i in range(WINDOW):
            step = cost + differs[:, i : i + cost.shape[1]]
            np.minimum(step[:-1], cost[1:] + 1, out=step[:-1])
            for run in (1, 2, 4, 8):  # together more added characters than any budget allows
                np.minimum(step[run:], step[:-run] + run, out=step[run:])
            cost = step
        edits, best = cost.min(0).astype(np.int64), cost.argmin(0)
        at, item, place = at[: len(edits)], item[: len(edits)], place[0, : len(edits)]
        good = (at <= np.repeat(high, size)[: len(edits)]) & (edits <= self.budget[item])
        start = place + best
        return np.stack([item, start, start + self.length[item], edits], axis=1)[good]


def _passages(windows: pd.DataFrame) -> pd.DataFrame:
    """One row per text and item, from the first to the last of its windows."""
    return windows.groupby(["doc", "item"], as_index=False).agg({"start": "min", "end": "max", "edits": "min"})


def _scan(texts: list[str], index: BenchmarkIndex):
    """Passages in the texts: ``doc`` (position in ``texts``), ``item``, ``start``, ``end`` and ``edits``."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= SCAN_CHARS):
            size += len(texts[end]) + len(_GAP)
            end += 1
        group = texts[at:end]
        starts = np.cumsum([0, *(len(t) + len(_GAP) for t in group)])
        codes = _codes(_GAP.join(group))
        # Slices of a long text overlap by more than a window and its band.
        for low in range(0, max(len(codes), 1), SCAN_CHARS):
            item, start, stop, edits = index.find(codes[low : low + SCAN_CHARS + 2 * (WINDOW + BAND)]).T
            which = np.searchsorted(starts, low + np.maximum(start, 0) + Q, "right") - 1
            start, stop = low + start - starts[which], low + stop - starts[which]
            yield _passages(pd.DataFrame({"doc": at + which, "item": item, "start": start, "end": stop, "edits": edits}))
        at = end


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Passages of benchmark items in documents, one row per document and item.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (of the stretch from the first to
    the last matching window, in characters of the normalised text: lower case, white space
    collapsed) and ``edits`` (of the closest window). An item is found when any ``WINDOW``
    characters of it occur with at most ``EDIT_SHARE`` edits per character; a shorter item
    must occur as a whole. Null, empty and shorter texts than ``Q`` characters match nothing,
    as does an empty benchmark. Repeated documents and items give repeated rows. Binary
    document ids stay binary. Other columns of either table are ignored.
    """
    spark = docs.sparkSession
    id_type = "binary" if dict(docs.dtypes)[id_col] == "binary" else "long"
    rows = docs.select(F.col(id_col).cast(id_type).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    parts = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARS) + 1
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part) if parts > 1 else items
        index = BenchmarkIndex.of([tuple(r) for r in own.collect()])
        shared = spark.sparkContext.broadcast(index)
        here = rows.mapInPandas(_matcher(shared, id_type), f"doc_id {id_type}, item_id long, start long, end long, edits int")
        found = here if found is None else found.unionByName(here)
    return found


def _matcher(shared, id_type: str):
    def match(batches):
        for batch in batches:
            index, doc_ids = shared.value, batch["doc_id"].astype("Int64" if id_type == "long" else object)
            none = pd.DataFrame(columns=["doc", "item", "start", "end", "edits"], dtype="int64")
            one = _passages(pd.concat([none, *_scan([normalised(t) for t in batch["text"]], index)]))
            yield pd.DataFrame(
                {
                    "doc_id": doc_ids.iloc[one["doc"].astype(int)].reset_index(drop=True),
                    "item_id": pd.array([index.ids[i] for i in one["item"].astype(int)], dtype="Int64"),
                    "start": one["start"].clip(lower=0).astype("int64"),
                    "end": one["end"].astype("int64"),
                    "edits": one["edits"].astype("int32"),
                }
            )

    return match
