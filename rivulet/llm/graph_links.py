"""Links between similar vectors from navigable small-world graphs.

Vectors are dealt into shards, and each shard becomes a hierarchical graph in
which near vectors are neighbours.  All vectors search all shards by walking
these graphs with a beam, many queries at a time.  An audit searches for vectors
that are moved to the edge of being a link; the beam widens until it finds them.
Equal vectors are one node that stands for all their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, local_components
from .vectors import matrix, usable, usable_vectors

SHARD = "shard int, size int, ids binary, copies binary, data binary, levels int, links binary"
NEIGHBOURS = 12  # links of a node in each layer
_QUERIES = 512   # searched at a time
_WIDEST = 128    # beam; where it isn't enough, a full scan is cheaper
_BLOCK = 1 << 19  # pairs compared at a time in a full scan


def _diverse(x: np.ndarray, base: np.ndarray, found: np.ndarray, sims: np.ndarray) -> np.ndarray:
    """Of candidates (best first, -1: none) those nearer to their base than to any
    candidate kept before; free places go to the nearest of the rest."""
    vectors = x[found]
    between = np.einsum("bid,bjd->bij", vectors, vectors)
    there = (found >= 0) & (found != base[:, None])
    kept = np.zeros(found.shape, bool)
    for i in range(found.shape[1]):
        near = ((between[:, i] > sims[:, i:i + 1]) & kept).any(1)
        kept[:, i] = there[:, i] & ~near & (kept.sum(1) < NEIGHBOURS)
    order = np.argsort(np.where(kept, 0, np.where(there, 1, 2)), axis=1, kind="stable")[:, :NEIGHBOURS]
    return np.where(np.take_along_axis(there, order, 1), np.take_along_axis(found, order, 1), -1)


def beam_search(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk one layer from the entry nodes; the best ``width`` nodes met (-1: none) and
    their similarities, best first."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(x) + 1), bool)  # the last column stands for no node
    seen[:, -1] = True
    found = np.full((n, width), -1, np.int32)
    sims = np.full((n, width), -np.inf, np.float32)
    first = entry[:, :width]
    found[:, :first.shape[1]] = first
    sims[:, :first.shape[1]] = np.where(first >= 0, np.einsum("bmd,bd->bm", x[first], queries), -np.inf)
    seen[rows, first] = True
    open_ = found >= 0
    live = np.arange(n)
    while len(live):
        # The two best nodes of each beam that haven't been walked from.
        order = np.argsort(~open_[live], axis=1, kind="stable")[:, :2]
        at = np.where(np.take_along_axis(open_[live], order, 1), np.take_along_axis(found[live], order, 1), -1)
        open_[live[:, None], order] = False
        near = np.where(at[:, :, None] >= 0, links[at], -1).reshape(len(live), -1)
        near = np.sort(near, 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[live[:, None], near]] = -1
        seen[live[:, None], near] = True
        s = np.einsum("bmd,bd->bm", x[near], queries[live])
        s[near < 0] = -np.inf
        all_sims = np.concatenate([sims[live], s], 1)
        order = np.argsort(-all_sims, axis=1, kind="stable")[:, :width]
        sims[live] = np.take_along_axis(all_sims, order, 1)
        found[live] = np.take_along_axis(np.concatenate([found[live], near], 1), order, 1)
        open_[live] = np.take_along_axis(np.concatenate([open_[live], near >= 0], 1), order, 1)
        live = live[open_[live].any(1)]
    return found, sims


def _descend(x: np.ndarray, layers: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """An entry node for the lowest layer for each query; node 0 is in all layers."""
    entry = np.zeros((len(queries), 1), np.int32)
    for links in layers[:0:-1]:
        entry = beam_search(x, links, queries, entry, 4)[0]
    return entry


def build_graph(x: np.ndarray) -> np.ndarray:
    """Links of unit vectors: layer, node, neighbours (-1: none).  Node i is in the
    layers that powers of 16 allow: a sixteenth of the nodes in each next layer,
    the first ones, as their order is random."""
    n = len(x)
    sizes = [n]
    while sizes[-1] > 64:
        sizes.append(-(-sizes[-1] // 16))
    layers = np.full((len(sizes), n, NEIGHBOURS * 2), -1, np.int32)
    for level in range(len(sizes) - 1, -1, -1):
        links, size, done = layers[level], sizes[level], 1
        while done < size:
            new = np.arange(done, min(size, done + max(1, min(_QUERIES, done // 2))))
            entry = np.zeros((len(new), 1), np.int32)
            for upper in layers[:level:-1]:
                entry = beam_search(x, upper, x[new], entry, 4)[0]
            found, sims = beam_search(x, links, x[new], entry, 2 * NEIGHBOURS)
            out = _diverse(x, new, found, sims)
            links[new, :NEIGHBOURS] = out
            # Links back; a node with too many keeps diverse ones.
            to, back = out.ravel(), np.repeat(new, NEIGHBOURS)
            to, back = to[to >= 0], back[to >= 0]
            order = np.argsort(to, kind="stable")
            to, back = to[order], back[order]
            place = np.arange(len(to)) - np.searchsorted(to, to)
            nodes = np.unique(to)
            wide = np.full((len(nodes), 2 * NEIGHBOURS + min(int(place.max()) + 1, 64)), -1, np.int32)
            wide[:, :2 * NEIGHBOURS] = links[nodes]
            fits = place < wide.shape[1] - 2 * NEIGHBOURS
            wide[np.searchsorted(nodes, to[fits]), 2 * NEIGHBOURS + place[fits]] = back[fits]
            used = (wide >= 0).sum(1)
            order = np.argsort(wide < 0, axis=1, kind="stable")
            wide = np.take_along_axis(wide, order, 1)
            easy = used <= 2 * NEIGHBOURS
            links[nodes[easy]] = wide[easy, :2 * NEIGHBOURS]
            full, rest = nodes[~easy], wide[~easy]
            if len(full):
                s = np.where(rest >= 0, np.einsum("bmd,bd->bm", x[rest], x[full]), -np.inf)
                order = np.argsort(-s, axis=1, kind="stable")
                kept = _diverse(x, full, np.take_along_axis(rest, order, 1), np.take_along_axis(s, order, 1))
                links[full] = -1
                links[full, :NEIGHBOURS] = kept
            done += len(new)
    return layers


class Tally:
    """Links among the unit vectors ``x`` of a tile, added up block by block, so that a large
    group of similar vectors never stands as a list of its pairs.

    ``weight`` is the number of rows that each vector stands for. ``label`` names one vector
    of each vector's component.
    """

    def __init__(self, x: np.ndarray, weight: np.ndarray, least: float):
        self.x, self.weight, self.least = x, weight.astype(float), least
        self.small = x.astype(np.float32)
        self.scanned = np.zeros(len(x), bool)
        self.own = np.zeros(len(x))      # rows that a scanned vector links to
        self.passed = np.zeros(len(x))   # rows of scanned vectors that link to a vector
        self.label = np.arange(len(x))

    def connect(self, i: np.ndarray, j: np.ndarray) -> None:
        """Merge the components of linked vectors."""
        if len(i):
            every = np.arange(len(self.x))
            self.label = local_components(len(every), np.concatenate([every, i]), np.concatenate([self.label, j]))

    def scan(self, nodes: np.ndarray, rows: slice) -> np.ndarray:
        """Compare vectors with all others of ``rows``; how many of them each links to."""
        found = np.zeros(len(nodes), np.int64)
        step = max(1, _BLOCK // max(1, rows.stop - rows.start))
        for k in range(0, len(nodes), step):
            part = nodes[k:k + step]
            near = self.x[part] @ self.x[rows].T >= self.least
            itself = np.flatnonzero((part >= rows.start) & (part < rows.stop))
            near[itself, part[itself] - rows.start] = False
            self.own[part] += near @ self.weight[rows]
            self.passed[rows] += self.weight[part] @ near
            found[k:k + step] = near.sum(1)
            i, j = np.nonzero(near & (self.label[part][:, None] != self.label[rows]))
            self.connect(part[i], j + rows.start)
        self.scanned[nodes] = True
        return found

    def add(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Add possible links, found by walking, that no scan has counted; the number of rows
        that each vector links to in all."""
        new = ~self.scanned[i] & ~self.scanned[j]
        keys = np.unique(np.minimum(i, j)[new] * len(self.x) + np.maximum(i, j)[new])
        i, j = np.divmod(keys, len(self.x))
        good = np.concatenate([np.empty(0, bool), *(
            np.einsum("nd,nd->n", self.x[i[k:k + 65536]], self.x[j[k:k + 65536]]) >= self.least
            for k in range(0, len(i), 65536))])
        i, j = i[good], j[good]
        self.connect(i, j)
        walked = (np.bincount(i, self.weight[j], len(self.x)) + np.bincount(j, self.weight[i], len(self.x)))
        return (np.where(self.scanned, self.own, self.passed) + walked).astype(np.int64)


def _audit_queries(x: np.ndarray, nodes: np.ndarray, least: float) -> np.ndarray:
    """For each of ``nodes`` a unit vector in a random direction from it, whose cosine with it
    is hardly more than ``least``: the hardest link that a walk has to find."""
    base = x[nodes]
    side = np.random.default_rng(11).normal(size=base.shape).astype(np.float32)
    side -= (side * base).sum(1, keepdims=True) * base
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-9)
    cosine = min(1.0, least + 0.02 * (1 - least))
    return (cosine * base + np.sqrt(1 - cosine ** 2) * side).astype(np.float32)


def walk_links(tally: Tally, nodes: np.ndarray, rows: slice, layers: np.ndarray, width: int = 8,
               recall: float = 0.9, audited: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Possible links between ``nodes`` and ``rows``, whose graph is ``layers``.

    First the graph is audited: ``audited`` of its vectors are moved until they are hardly a link
    any more, and searched for. The beam doubles until ``recall`` of them are found; links are
    searched from both ends, which squares the share that is missed. Where no beam suffices,
    all nodes are compared in full. A walk whose beam holds nothing but links may have more and
    is repeated with a wider one; the last resort is a full comparison, too.
    """
    slack, x = tally.least - 1e-5, tally.small[rows]

    def walk(queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        return beam_search(x, layers[0], queries, _descend(x, layers, queries), width)

    targets = np.random.default_rng(7).permutation(len(x))[:audited]
    queries = _audit_queries(x, targets, tally.least)
    while width <= _WIDEST and 4 * width < len(x):
        found, sims = walk(queries, width)
        good = (found == targets[:, None]).any(1) | (sims >= slack).all(1)
        if good.mean() >= recall:
            break
        width *= 2
    pairs = [(np.empty(0, np.int64),) * 2]
    waiting = nodes
    while width <= _WIDEST and 4 * width < len(x) and len(waiting):
        full = [np.empty(0, np.int64)]
        for k in range(0, len(waiting), _QUERIES):
            part = waiting[k:k + _QUERIES]
            found, sims = walk(tally.small[part], width)
            near, found = sims >= slack, found + rows.start
            more = near.all(1)
            full.append(part[more])
            q, r = np.nonzero(near & ~more[:, None] & (found != part[:, None]))
            pairs.append((part[q], found[q, r].astype(np.int64)))
        waiting, width = np.concatenate(full), 4 * width
    tally.scan(waiting, rows)
    q, r = (np.concatenate(v) for v in zip(*pairs, strict=True))
    return q, r


def tile_links(a: tuple, b: tuple, same: bool, least: float) -> pd.DataFrame:
    """Links between two shards (ids, rows that each vector stands for, vectors, graph),
    searched from both sides and verified in double precision: each linked vector with the
    number of rows it links to and one vector of its component in this tile."""
    ids, weight, x = a[:3] if same else (np.concatenate(v) for v in zip(a[:3], b[:3], strict=True))
    tally = Tally(x / np.linalg.norm(x, axis=1, keepdims=True), weight, least)
    every, cut = np.arange(len(ids)), len(a[0])
    if same:
        i, j = walk_links(tally, every, slice(0, cut), a[3])
    else:
        i, j = (np.concatenate(v) for v in zip(
            walk_links(tally, every[:cut], slice(cut, len(ids)), b[3]),
            walk_links(tally, every[cut:], slice(0, cut), a[3]), strict=True))
    counts = tally.add(i, j)
    linked = counts > 0
    return pd.DataFrame({"vec_id": ids[linked], "n_links": counts[linked], "other": ids[tally.label[linked]]})


def link_vectors(table: DataFrame, least: float = 0.95, shards: int = 4, shard_bytes: int = 1 << 24) -> DataFrame:
    """Components of vectors (``vec_id``, ``embedding``) whose cosine, in double
    precision, is ``least`` or more.

    Returns one row for each row of ``table``: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable) and ``kept``
    (whether that is its own). Vectors that are null, zero or hold null or
    non-finite components link with nothing; rows with one id count once;
    vectors of different length don't link; other columns are ignored.

    Each pair of shards is one task, which holds both. There are at least ``shards``,
    and as many as keep the vectors of one to about ``shard_bytes``.
    """
    rows = usable_vectors(table)
    vector = ["size", "hash", "hash2"]  # 128 bits tell vectors apart
    named = rows.select("vec_id", F.size("embedding").alias("size"), F.xxhash64("embedding").alias("hash"),
                        F.xxhash64(F.lit(1), "embedding").alias("hash2"))
    distinct = named.groupBy(vector).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    numbers = distinct.agg(F.sum("size")).first()[0] or 0
    shards = max(shards, -(-8 * numbers // shard_bytes))
    vectors = (rows.join(distinct.select(F.col("first").alias("vec_id"), "copies"), "vec_id")
               .withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.random.default_rng(5).permutation(np.argsort(rows.vec_id.to_numpy()))]
        x = matrix(rows.embedding)
        graph = build_graph((x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32))
        return pd.DataFrame({"shard": [rows.shard.iloc[0]], "size": [x.shape[1]],
                             "ids": [rows.vec_id.to_numpy("<i8").tobytes()],
                             "copies": [rows.copies.to_numpy("<i8").tobytes()], "data": [x.tobytes()],
                             "levels": [len(graph)], "links": [graph.tobytes()]})

    graphs = (vectors.groupBy("shard", F.size("embedding").alias("size")).applyInPandas(build, SHARD)
              .checkpoint())
    whole = F.struct("shard", "ids", "copies", "data", "levels", "links")
    left = graphs.select("size", whole.alias("a"), F.explode(F.sequence("shard", F.lit(shards - 1))).alias("shard"))
    right = graphs.select("size", "shard", whole.alias("b"))

    def opened(shard: dict) -> tuple:
        ids = np.frombuffer(shard["ids"], "<i8")
        return (ids, np.frombuffer(shard["copies"], "<i8"), np.frombuffer(shard["data"]).reshape(len(ids), -1),
                np.frombuffer(shard["links"], np.int32).reshape(shard["levels"], len(ids), -1))

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for k in range(batch.num_rows):
                a, b = batch["a"][k].as_py(), batch["b"][k].as_py()
                yield pa.RecordBatch.from_pandas(
                    tile_links(opened(a), opened(b), a["shard"] == b["shard"], least), preserve_index=False)

    pairs = left.join(right, ["size", "shard"]).select("a", "b").repartition(shards * (shards + 1) // 2)
    found = pairs.mapInArrow(search, "vec_id long, n_links long, other long").checkpoint()
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("n_links"))
    parts = connected_components(found.select("vec_id", "other")).withColumnRenamed("node", "first")
    groups = (distinct.join(links, "first", "left").join(parts, "first", "left")
              .select(*vector, (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component")))
    members = named.join(groups, vector).select("vec_id", "n_links", "component")
    own = F.col("usable")
    return (table.select("vec_id", usable(F.col("embedding")).alias("usable")).join(members, "vec_id", "left")
            .select("vec_id", F.coalesce(F.when(own, F.col("n_links")), F.lit(0)).alias("n_links"),
                    F.coalesce(F.when(own, F.col("component")), F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
