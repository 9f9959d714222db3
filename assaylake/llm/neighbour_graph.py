"""Approximate nearest neighbours by inner product, over a graph of near vectors.

The graph links every vector to its nearest ones, and is built by descent: a neighbour of a
neighbour is likely a neighbour too. It starts from vectors that lie on the same side of many
random planes. Then, round by round, the vectors that meet at a common neighbour are compared
with each other and keep what they find nearer, until little changes. A query walks the graph:
it looks at the neighbours of the nearest vectors found so far, until none of these is new, and
the last ones are ranked by their exact inner products.

All of this runs in blocks of bounded size. A block names the vectors that it needs, and a join
sends it each of them once, as one byte per component. Lengths count: a vector is given one more
component that brings it to the length of the longest, so that the nearest vector on the graph
has the largest inner product. Equal vectors are one node of the graph.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.ordering import materialize

#: Links of a node, and how many of the nodes that link to it take part in a round.
LINKS = 40
BACK_LINKS = 30
#: Random orders the graph starts from, the rows compared in them at a time, and links kept of each.
ORDERS = 8
ORDER_ROWS = 2048
ORDER_LINKS = 16
#: The descent ends when a round changes no more than this share of the links.
SETTLED = 0.2
#: Nodes, and queries, that one task works on at a time.
BLOCK_NODES = 1 << 14
BLOCK_QUERIES = 2048
#: Nearest nodes that a query keeps while it walks, per result asked for.
BEAM = 6
#: Nodes whose neighbours a query looks at in one round, best first.
OPENED = 32
#: Longest vectors that every query looks at first, besides its own surroundings.
ENTRIES = 64

_PLANES = 24
_LISTS = "node long, code binary, near array<long>, score array<float>"
_GRAPH = f"{_LISTS}, marks binary, changed int"
_WALK = "block int, node long, code binary, beam array<long>, score array<float>, open array<long>, ask array<long>"


# ------------------------------------------------------------------ vectors as bytes, lists as arrays


def pack(vectors: np.ndarray, longest: float) -> pa.Array:
    """Vectors as one byte per component, their scale, and the component that makes up their length."""
    x = vectors / longest
    scale = np.abs(x).max(1, keepdims=True) / 127
    missing = np.sqrt(np.maximum(1 - (x**2).sum(1, keepdims=True), 0))
    parts = np.round(x / scale).astype(np.int8), scale.astype("<f4"), missing.astype("<f4")
    data = np.concatenate([part.view(np.uint8).reshape(len(x), -1) for part in parts], axis=1)
    ends = np.arange(len(x) + 1, dtype=np.int32) * data.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(x), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def unpack(codes) -> np.ndarray:
    """The vectors of ``pack``, approximately, with the added component last."""
    data = np.frombuffer(b"".join(codes.to_pylist()), dtype=np.uint8).reshape(len(codes), -1)
    scale, missing = (np.ascontiguousarray(data[:, a:b]).view("<f4") for a, b in ((-8, -4), (-4, data.shape[1])))
    return np.concatenate([data[:, :-8].view(np.int8) * scale, missing], axis=1)


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The row of every entry of a list column, and the entry."""
    whole = lists.combine_chunks()
    sizes = whole.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(whole)), sizes), whole.flatten().to_numpy(zero_copy_only=False)


def _lists(row: np.ndarray, entries: np.ndarray, rows: int) -> pa.Array:
    """Entries in ascending order of their rows as a list column."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), pa.array(entries))


def _nearest(row: np.ndarray, entry: np.ndarray, score: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` best entries of every row, best first."""
    order = np.lexsort((entry, -score, row))
    row = row[order]
    return order[np.arange(len(row)) - np.searchsorted(row, row) < keep]


def _marks(nodes: np.ndarray) -> np.ndarray:
    """Two bytes that stand for a node where links only need to be told apart."""
    return (nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.uint16) | 1


def _block(node: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(blocks)).cast("int")


def _meet(rows: DataFrame, wanted: Column, nodes: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work`` on every block of ``rows`` together with the rows of ``nodes`` it names, each once."""
    named = rows.select(F.col("block").alias("by"), F.explode(wanted).alias("node")).distinct().join(nodes, "node")
    return rows.groupBy("block").cogroup(named.groupBy("by")).applyInArrow(work, schema)


# ------------------------------------------------------------------ building the graph


def _packed(vectors: DataFrame, longest: float) -> DataFrame:
    """``node``, ``code`` and a sort key for every random order."""

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            code = pack(batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1), longest)
            x = unpack(code)
            planes = np.random.default_rng(0).normal(size=(x.shape[1], ORDERS * _PLANES))
            sides = (x @ planes > 0).reshape(-1, _PLANES) @ (1 << np.arange(_PLANES))
            keys = _lists(np.repeat(np.arange(len(x)), ORDERS), sides, len(x))
            yield pa.RecordBatch.from_arrays([batch["node"], code, keys], names=["node", "code", "keys"])

    return vectors.mapInArrow(prepare, "node long, code binary, keys array<long>")


def _near_in_order(packed: DataFrame) -> DataFrame:
    """Links between vectors that lie close together in one of the random orders."""

    def within(rows: pa.Table) -> pa.RecordBatch:
        x, node = unpack(rows["code"]), rows["node"].to_numpy()
        score = x @ x.T
        np.fill_diagonal(score, -np.inf)
        keep = min(ORDER_LINKS, len(x) - 1)
        best = np.argpartition(-score, keep - 1, axis=1)[:, :keep] if keep else np.zeros((len(x), 0), dtype=int)
        row = np.repeat(np.arange(len(x)), keep)
        near, score = _lists(row, node[best.ravel()], len(x)), _lists(row, np.take_along_axis(score, best, 1).ravel(), len(x))
        codes = pa.nulls(len(x), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(node), codes, near, score], names=["node", "code", "near", "score"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                new = pa.Table.from_batches([batch])
                held = new if held is None else pa.concat_tables([held, new])
            while held is not None and held.num_rows:
                turn = held["turn"].to_numpy()
                end = int(np.searchsorted(turn, turn[0], "right"))
                if end >= 2 * ORDER_ROWS:
                    end = ORDER_ROWS
                elif end == len(turn) and batch is not None:
                    break  # more rows of this order may follow
                yield within(held.slice(0, end))
                held = held.slice(end)

    turns = packed.select("node", "code", F.posexplode("keys").alias("turn", "key"))
    return turns.repartitionByRange("turn", "key").sortWithinPartitions("turn", "key").mapInArrow(walk, _LISTS)


def _linked(graph: DataFrame, found: DataFrame, blocks: int) -> DataFrame:
    """The graph with the best of its links and those found; ``changed`` counts the new ones."""

    def best(rows: pa.Table) -> pa.Table:
        node, row = np.unique(rows["node"].to_numpy(), return_inverse=True)
        codes = rows["code"].combine_chunks()
        own = codes.is_valid().to_numpy(zero_copy_only=False)
        at, near = _flat(rows["near"])
        score, fresh, row_of = _flat(rows["score"])[1], ~own[at], row[at]
        order = np.lexsort((fresh, near, row_of))
        near, score, fresh, row_of = near[order], score[order], fresh[order], row_of[order]
        once = np.ones(len(near), dtype=bool)
        once[1:] = (near[1:] != near[:-1]) | (row_of[1:] != row_of[:-1])
        once &= near != node[row_of]
        near, score, fresh, row_of = near[once], score[once], fresh[once], row_of[once]
        top = _nearest(row_of, near, score, LINKS)
        near, score, row_of = near[top], score[top], row_of[top]
        marks = np.zeros((len(node), LINKS), dtype=np.uint16)
        marks[row_of, np.arange(len(row_of)) - np.searchsorted(row_of, row_of)] = _marks(near)
        place = np.flatnonzero(own)[np.argsort(row[own])]
        return pa.table(
            {
                "node": node,
                "code": codes.take(pa.array(place)),
                "near": _lists(row_of, near, len(node)),
                "score": _lists(row_of, score, len(node)),
                "marks": pa.array([m.tobytes() for m in marks], pa.binary()),
                "changed": pa.array(np.bincount(row_of[fresh[top]], minlength=len(node)), pa.int32()),
            }
        )

    both = graph.select("node", "code", "near", "score").unionByName(found)
    return both.groupBy(_block("node", blocks)).applyInArrow(best, _GRAPH)


def _introduced(graph: DataFrame, blocks: int) -> DataFrame:
    """Links between nodes that meet at a common neighbour, where they are nearer than present ones."""
    back = graph.select(F.explode("near").alias("hub"), "node")
    some = Window.partitionBy("hub").orderBy(F.xxhash64("hub", "node"))
    back = back.withColumn("nth", F.row_number().over(some)).where(F.col("nth") <= BACK_LINKS)
    meetings = graph.select(F.col("node").alias("hub"), F.concat(F.array("node"), "near").alias("guests")).unionByName(
        back.groupBy("hub").agg(F.collect_list("node").alias("guests"))
    )
    meetings = materialize(meetings.withColumn("block", _block("hub", blocks)))
    full = F.size("score") == LINKS
    guests = graph.select("node", "code", "marks", F.when(full, F.get("score", F.lit(LINKS - 1))).otherwise(-2.0).alias("least"))

    def introduce(meeting: pa.Table, guest: pa.Table) -> pa.Table:
        guest = guest.sort_by("node")
        node = guest["node"].to_numpy()
        marks = np.frombuffer(b"".join(guest["marks"].to_pylist()), dtype=np.uint16).reshape(len(node), -1)
        # One more row stands for the empty places of hubs with fewer guests.
        x = np.concatenate([unpack(guest["code"]), np.zeros((1, unpack(guest["code"][:1]).shape[1]), dtype=np.float32)])
        least = np.append(guest["least"].to_numpy().astype(np.float32), np.float32(np.inf))
        at, who = _flat(meeting["guests"])
        hub = np.unique(meeting["hub"].to_numpy(), return_inverse=True)[1][at]
        met = np.unique(hub * len(node) + np.searchsorted(node, who))
        hub, who = np.divmod(met, len(node))
        nth = np.arange(len(hub)) - np.searchsorted(hub, hub)
        table = np.full((hub.max() + 1, nth.max() + 1), -1)
        table[hub, nth] = who
        pair, score = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32)
        found, size = [], 0
        for low in range(0, len(table), 256):
            group = table[low : low + 256]
            close = x[group] @ x[group].transpose(0, 2, 1)
            nearer = (close > least[group][:, :, None]) & (group >= 0)[:, None, :] & (group[:, :, None] != group[:, None, :])
            which, one, other = np.nonzero(nearer)
            a, b = group[which, one], group[which, other]
            unknown = (marks[a] != _marks(node[b])[:, None]).all(1)
            found.append((a[unknown] * len(node) + b[unknown], close[which, one, other][unknown]))
            size += len(found[-1][0])
            if size > 1 << 22 or low + 256 >= len(table):
                pair, score = (np.concatenate([old, *new]) for old, new in zip((pair, score), zip(*found)))
                pair, place = np.unique(pair, return_index=True)
                top = np.sort(_nearest(pair // len(node), pair, score[place], LINKS))
                pair, score, found, size = pair[top], score[place][top], [], 0
        rows, row = np.unique(pair // len(node), return_inverse=True)
        return pa.table(
            {
                "node": node[rows],
                "code": pa.nulls(len(rows), pa.binary()),
                "near": _lists(row, node[pair % len(node)], len(rows)),
                "score": _lists(row, score, len(rows)),
            }
        )

    return _meet(meetings, F.col("guests"), guests, introduce, _LISTS)


def neighbour_graph(vectors: DataFrame, longest: float) -> DataFrame:
    """Every ``node`` of ``vectors`` with its ``near`` nodes, nearest first, and its packed vector."""
    packed = materialize(_packed(vectors, longest))
    nodes = packed.count()
    blocks = nodes // BLOCK_NODES + 1
    empty = packed.select("node", "code", F.array().cast("array<long>").alias("near"), F.array().cast("array<float>").alias("score"))
    graph = materialize(_linked(empty, _near_in_order(packed), blocks))
    while True:
        graph = materialize(_linked(graph, _introduced(graph, blocks), blocks))
        changed, links = graph.agg(F.sum("changed"), F.sum(F.size("near"))).first()
        if (changed or 0) <= SETTLED * (links or 0):
            return graph


# ------------------------------------------------------------------ walking it


def _walk(graph: DataFrame, queries: DataFrame, entries: list[int], beam: int) -> DataFrame:
    """For every ``node`` of ``queries`` the nearest nodes found, in ``beam``."""
    blocks = queries.count() // BLOCK_QUERIES + 1
    none = lambda kind: F.array().cast(f"array<{kind}>")
    first = F.array(*map(F.lit, entries)).cast("array<long>")
    state = queries.join(graph, "node").select(
        _block("node", blocks).alias("block"), "node", "code", none("long").alias("beam"),
        none("float").alias("score"), none("long").alias("open"), F.array_union(F.concat(F.array("node"), "near"), first).alias("ask"),
    )

    def changed(rows: pa.Table, **columns: list) -> pa.Table:
        for name, values in columns.items():
            kind = pa.float32() if name == "score" else pa.int64()
            rows = rows.set_column(rows.column_names.index(name), name, pa.array(values, pa.list_(kind)))
        return rows

    def look(rows: pa.Table, asked: pa.Table) -> pa.Table:
        """Score what is asked for; what enters the beam is open until its neighbours were asked for."""
        if not asked.num_rows:  # nothing new is near these queries
            return rows
        asked = asked.sort_by("node")
        node, x, own = asked["node"].to_numpy(), unpack(asked["code"])[:, :-1], unpack(rows["code"])[:, :-1]
        out = {"beam": [], "score": [], "open": [], "ask": [[]] * len(own)}
        for q, held, score, left, ask in zip(own, *(rows[c].to_pylist() for c in ("beam", "score", "open", "ask"))):
            ask = np.array(ask, dtype=np.int64)
            near = np.concatenate([np.array(held, dtype=np.int64), ask])
            score = np.concatenate([np.array(score, dtype=np.float32), x[np.searchsorted(node, ask)] @ q])
            top = np.lexsort((near, -score))[:beam]
            out["beam"].append(near[top])
            out["score"].append(score[top])
            out["open"].append(near[top[(top >= len(held)) | np.isin(near[top], left)]])
        return changed(rows, **out)

    def ask(rows: pa.Table, opened: pa.Table) -> pa.Table:
        """Ask for the neighbours of the best open nodes."""
        near = dict(zip(opened["node"].to_pylist(), (x.values.to_numpy() for x in opened["near"])))
        open_ = rows["open"].to_pylist()
        wanted = [
            np.setdiff1d(np.concatenate([near[n] for n in nodes[:OPENED]]), held) if nodes else []
            for nodes, held in zip(open_, rows["beam"].to_pylist())
        ]
        return changed(rows, ask=wanted, open=[nodes[OPENED:] for nodes in open_])

    vectors, links = graph.select("node", "code"), graph.select("node", "near")
    while True:
        state = materialize(_meet(state, F.col("ask"), vectors, look, _WALK))
        if state.where(F.size("open") > 0).isEmpty():
            return state
        state = materialize(_meet(state, F.slice("open", 1, OPENED), links, ask, _WALK))


def _exact_scores(walked: DataFrame, nodes: DataFrame) -> DataFrame:
    """``asking`` and ``node``, one of those in its beam, with their exact inner product."""

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("node")
        node = found["node"].to_numpy()
        x = _flat(found["vector"])[1].astype(np.float64).reshape(len(node), -1)
        at, near = _flat(rows["beam"])
        asking = rows["node"].to_numpy()[at]
        exact = np.einsum("nd,nd->n", x[np.searchsorted(node, asking)], x[np.searchsorted(node, near)])
        return pa.table({"asking": asking, "node": near, "score": exact})

    return _meet(walked, F.array_union("beam", F.array("node")), nodes, score, "asking long, node long, score double")


def nearest_vectors(
    vectors: DataFrame, is_query: Column, keep: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For every row of ``vectors`` that ``is_query`` picks, the ``keep`` others nearest to it.

    ``is_query`` is a condition on ``vec_id``. Nearness is the largest inner product. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (of the given vectors, in double
    precision); equal scores in ascending order of ids. The search is approximate: it may miss
    some of the nearest, but every score is exact.

    Rows take no part without an id, or with a vector that is null, empty, all zero, or holds
    a null or non-finite component, and neither do vectors of another length than most. Of rows
    that share an id one counts. An empty table, or one vector alone, gives no rows. Other
    columns are ignored.
    """
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    given = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    sound = given.where("vec_id IS NOT NULL").where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    usual = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.col("count").desc(), "n").first()
    alike = sound.where(F.size("vector") == (usual.n if usual else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    single = materialize(alike)
    nodes = materialize(single.groupBy("vector").agg(F.min("vec_id").alias("node")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    longest = nodes.select("node", length.alias("length")).orderBy(F.col("length").desc(), "node").limit(ENTRIES).collect()
    graph = neighbour_graph(nodes, longest[0].length if longest else 1.0)

    queries = materialize(single.where(is_query).join(nodes, "vector").select(F.col("vec_id").alias("query_id"), "node"))
    scored = _exact_scores(_walk(graph, queries.select("node").distinct(), [r.node for r in longest], BEAM * keep), nodes)
    best = Window.partitionBy("asking").orderBy(F.col("score").desc())
    scored = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= keep + 1).drop("place")
    # Of equal vectors no more than the first few can be among a query's results.
    first = Window.partitionBy("vector").orderBy("vec_id")
    members = single.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= keep + 1)
    members = members.join(nodes, "vector").select("node", "vec_id")
    pairs = queries.withColumnRenamed("node", "asking").join(scored.join(members, "node"), "asking").where("query_id != vec_id")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return ranked.select("query_id", "rank", "vec_id", "score")
