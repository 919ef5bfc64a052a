"""The prefix trie against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from rivulet.llm.turn_trie import SearchTree, build_trie, middle_first

SCHEMA = "conv_id long, turn int, role string, text string, depth int, shard string"


def brute_force(turns: dict[int, list[tuple]]) -> set:
    """Every beginning of every conversation, straight from the definition."""
    nodes = defaultdict(list)
    for c, steps in turns.items():
        for d in range(len(steps) + 1):
            nodes[tuple(steps[:d])].append(c)
    below = defaultdict(list)
    for path in nodes:
        for d in range(len(path) + 1):
            below[path[:d]].append(path)
    out = set()
    for path, members in nodes.items():
        children = {p for p in below[path] if len(p) == len(path) + 1}
        leaves = sum(len(below[p]) == 1 for p in below[path])
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below[path] if p)
        ends = ",".join(str(c) for c in sorted(members) if len(turns[c]) == len(path))
        out.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children),
                 leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_every_beginning(spark):
    """Conversations made up for this test: a third are one, many begin alike, some have no turns."""
    rnd = random.Random(3)
    texts = ["yes", "no", "", "né", "more of this"]
    turns = {c: [(rnd.choice("ua"), rnd.choice(texts)) for _ in range(rnd.randint(1, 6))] for c in range(200)}
    turns |= {c: [("u", "yes"), ("a", "no"), ("u", "same")] for c in range(1000, 1100)}
    turns[500] = [("u", str(k % 7)) for k in range(300)]
    rows = [(c, None if not d else d, role or None, text or None, 1, "x") for c, steps in turns.items()
            for d, (role, text) in enumerate(steps)]
    turns |= {c: [] for c in (7000, 12, 8000) if c not in turns}
    rnd.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "u", "left out", 1, "x")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    want = brute_force(turns)
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for merged in ("true", "false"):  # one shard, then several that cut the large groups
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
        found = [tuple(r) for r in build_trie(table, ids).collect()]
        assert len(found) == len(want) and set(found) == want
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert build_trie(table.where("false")).count() == 0


def test_middle_first_keeps_the_search_tree_flat():
    assert sorted(middle_first(1000)) == list(range(1000))
    tree = SearchTree()
    nodes = {k: tree.insert([k]) for k in middle_first(1000)}
    assert [tree.insert([k]) for k in range(1000)] == [nodes[k] for k in range(1000)]

    def height(node: int) -> int:
        return 0 if node < 0 else 1 + max(height(tree.low[node]), height(tree.high[node]))

    assert height(tree.child[0]) == 10
