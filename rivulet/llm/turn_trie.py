"""A prefix trie over conversations: what they share, turn by turn.

Every turn becomes a 128-bit hash, and conversations are sorted by their turns and dealt into
range shards.  A shard numbers its turns and inserts its conversations into a ternary search tree,
the middle one first, so that the tree stays balanced.  One pass from the last node to the first
adds up members, leaves and savings.  Only nodes on the paths of a shard's first and last
conversation can go on in other shards; these are merged in the order of the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

# ``slot`` numbers the nodes that other shards may share, from the root along the first
# conversation, then along the last one; ``ends`` has the ids of conversations that end there.
NODES = ("shard int, slot int, key array<long>, depth long, conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, text_bytes long, ends binary, parent_slot int, parent_conv_id long")
MERGED = ("depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends binary, shard int, parent_slot int, shards array<int>, slots array<int>")
NO_ENDS = hashlib.sha256(b"").hexdigest()


class SearchTree:
    """A ternary search tree over sequences of numbers.

    Node 0 is the root, and each node comes after its parent. The children of a node are a
    binary tree of their own, which begins at ``child``.
    """

    def __init__(self):
        self.key, self.parent, self.depth = [-1], [-1], [0]
        self.child, self.low, self.high = [-1], [-1], [-1]

    def insert(self, sequence: list[int]) -> int:
        """The node at which a sequence ends."""
        node = 0
        for key in sequence:
            links, at = self.child, node
            while (found := links[at]) >= 0 and self.key[found] != key:
                links, at = self.low if key < self.key[found] else self.high, found
            if found < 0:
                found = links[at] = len(self.key)
                self.key.append(key)
                self.parent.append(node)
                self.depth.append(self.depth[node] + 1)
                for new in (self.child, self.low, self.high):
                    new.append(-1)
            node = found
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to a node."""
        out = []
        while node >= 0:
            out.append(node)
            node = self.parent[node]
        return out[::-1]


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1: the middle, then the middles of both halves, and so on."""
    spans = [(0, n)]
    for a, b in spans:
        if a < b:
            yield (a + b) // 2
            spans += [(a, (a + b) // 2), ((a + b) // 2 + 1, b)]


def _numbered(keys: np.ndarray) -> np.ndarray:
    """A number for each different pair, in the order of the pairs."""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    new = np.ones(len(keys), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]).any(1)
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(new) - 1
    return out


def shard_nodes(shard: int, conv_ids: np.ndarray, lengths: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> list[tuple]:
    """The nodes of one shard, whose conversations are sorted by turns and id, as ``NODES``."""
    turns, ends = _numbered(keys).tolist(), np.cumsum(lengths).tolist()
    starts = [0, *ends[:-1]]
    paths = [turns[a:b] for a, b in zip(starts, ends, strict=True)]
    firsts = [i for i, path in enumerate(paths) if not i or path != paths[i - 1]]
    tree, closing = SearchTree(), {}
    for k in middle_first(len(firsts)):
        i, stop = firsts[k], (firsts + [len(paths)])[k + 1]
        closing[tree.insert(paths[i])] = conv_ids[i:stop].tolist()
    n = len(tree.key)
    pair, size = dict(zip(turns, keys.tolist(), strict=True)), dict(zip(turns, sizes.tolist(), strict=True))
    left, right = (tree.path(tree.insert(paths[i])) for i in (0, -1))
    slots = {node: k for k, node in enumerate(dict.fromkeys(left + right))}
    members, least = [0] * n, [None] * n
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    out = []
    for node in range(n - 1, -1, -1):
        up = tree.parent[node]
        if own := closing.get(node):
            members[node] += len(own)
            least[node] = own[0] if least[node] is None else min(own[0], least[node])
        if up >= 0:
            members[up] += members[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
        if node in slots:
            continue
        leaves[node] += not children[node]
        saved[node] += (members[node] - 1) * size[tree.key[node]]
        children[up] += 1
        leaves[up] += leaves[node]
        saved[up] += saved[node]
    for node in range(n):
        up, ids = tree.parent[node], ",".join(map(str, closing.get(node, []))).encode()
        shared = node in slots
        out.append((shard, slots.get(node), pair[tree.key[node]] if shared and node else None, tree.depth[node],
                    least[node], members[node], children[node], leaves[node], saved[node],
                    size[tree.key[node]] if node else 0,
                    ids if shared else hashlib.sha256(ids).digest() if ids else None,
                    slots.get(up), None if up < 0 or up in slots else least[up]))
    return out


class _Open:
    """A node that further shards may add to."""

    def __init__(self, row: dict):
        self.key, self.depth, self.bytes = row["key"], row["depth"], row["text_bytes"]
        self.least, self.members, self.children, self.leaves, self.saved = row["conv_id"], 0, 0, 0, 0
        self.places, self.ids, self.any = [], hashlib.sha256(), False

    def add(self, row: dict) -> None:
        self.least = min(self.least, row["conv_id"])
        self.members += row["n_convs"]
        self.children += row["n_children"]
        self.leaves += row["n_leaves"]
        self.saved += row["saved_tokens"]
        self.places.append((row["shard"], row["slot"]))
        if row["ends"]:
            self.ids.update(b"," + row["ends"] if self.any else row["ends"])
            self.any = True

    def close(self, parent: _Open | None) -> tuple:
        self.leaves += not self.children
        self.saved += (self.members - 1) * self.bytes
        if parent:
            parent.children += 1
            parent.leaves += self.leaves
            parent.saved += self.saved
        shard, slot = parent.places[0] if parent else (None, None)
        shards, slots = zip(*self.places, strict=True)
        return (self.depth, self.least, self.members, self.children, self.leaves, self.saved,
                self.ids.digest() if self.any else None, shard, slot, list(shards), list(slots))


def merge_shared(rows: Iterator[dict]) -> Iterator[tuple]:
    """Nodes that shards may share, by shard and slot, as ``MERGED``. Only one path is open at a time."""
    path: list[_Open] = []

    def close(depth: int) -> Iterator[tuple]:
        while len(path) > depth:
            node = path.pop()
            yield node.close(path[-1] if path else None)

    for row in rows:
        depth = row["depth"]
        if len(path) <= depth or path[depth].key != row["key"]:
            yield from close(depth)
            path.append(_Open(row))
        path[depth].add(row)
    yield from close(0)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def build_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``), the empty one included.

    ``depth`` is its number of turns and ``conv_id`` the smallest conversation that starts with it;
    together they name it, and ``parent_conv_id`` the beginning one turn shorter.  ``n_convs``
    counts the conversations that start with it and ``n_children`` the beginnings one turn longer.
    Over the node and all below it, ``n_leaves`` counts those without children, and
    ``saved_tokens`` adds up the UTF-8 bytes of each one's last text, once for each conversation
    but the first.  ``ends_sha256`` is a digest of the conversations that end there: their ids in
    ascending order, joined by commas.

    Turns follow their number, null first, equal numbers a hash of role and text.  A null role or
    text is empty; repeated rows are turns of their own; rows without a ``conv_id`` are left out; an
    empty table gives no rows; other columns are ignored.  ``members`` (``conv_id``) adds
    conversations without turns.  A task holds one shard's turns as numbers, so a single
    conversation may have millions of turns, but not more.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    step = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                    F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), step.alias("step"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    steps = F.array_sort("steps")
    ordered = (rows.where("conv_id is not null").groupBy("conv_id").agg(F.collect_list("step").alias("steps"))
               .select("conv_id", F.flatten(F.transform(steps, lambda s: F.array(s["a"], s["b"]))).alias("keys"),
                       F.transform(steps, lambda s: s["size"]).alias("sizes"))
               .repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id"))
    node_schema, merged_schema = (_arrow_schema(turns, kinds) for kinds in (NODES, MERGED))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), None) if (batches := [b for b in batches if b.num_rows]) else None
        if table is not None:
            columns = {c: table[c].combine_chunks() for c in ("conv_id", "keys", "sizes")}
            nodes = shard_nodes(
                TaskContext.get().partitionId(), columns["conv_id"].to_numpy(),
                np.diff(columns["sizes"].offsets.to_numpy()), columns["keys"].flatten().to_numpy().reshape(-1, 2),
                columns["sizes"].flatten().to_numpy())
            for k in range(0, len(nodes), 10_000):
                yield _table(nodes[k:k + 10_000], node_schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for node in merge_shared(row for batch in batches for row in batch.to_pylist()):
            held.append(node)
            if len(held) == 10_000:
                yield _table(held, merged_schema)
                held = []
        yield _table(held, merged_schema)

    nodes = ordered.mapInArrow(grow, NODES).checkpoint()
    # At most two paths for each shard meet here.
    shared = (nodes.where("slot is not null").repartition(1).sortWithinPartitions("shard", "slot")
              .mapInArrow(merge, MERGED))
    places = (shared.select("conv_id", F.explode(F.arrays_zip("shards", "slots")).alias("at"))
              .select(F.col("conv_id").alias("above"), F.col("at.shards").alias("shard"), F.col("at.slots").alias("parent_slot")))
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends", "shard", "parent_slot"]
    every = (nodes.where("slot is null").select(*columns, "parent_conv_id")
             .unionByName(shared.select(*columns), allowMissingColumns=True))
    return every.join(places, ["shard", "parent_slot"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce(F.lower(F.hex("ends")), F.lit(NO_ENDS)).alias("ends_sha256"))


def _arrow_schema(table: DataFrame, kinds: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(table.sparkSession.createDataFrame([], kinds).schema)
