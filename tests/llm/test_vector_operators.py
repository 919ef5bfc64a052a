"""Vector search and links against brute force, with odd rows."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest

from rivulet.llm.components import connected_components
from rivulet.llm.graph_links import Tally, build_graph, link_vectors, tile_links, walk_links
from rivulet.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, block int"


@pytest.fixture(scope="module")
def made_up():
    """Vectors made up for these tests: groups of near copies, ties and unusable ones."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(700, 16))
    x[100:180] = x[100] + rng.normal(size=(80, 16)) * 0.05
    x[200:203] = x[200]
    return x.astype(np.float32)


@pytest.fixture(scope="module")
def vectors(spark, made_up):
    rows = [(i, v.tolist(), "a", 1) for i, v in enumerate(made_up)]
    odd = [(900, None, "", 0), (901, [0.0] * 16, "", 0), (902, [math.nan] * 16, "", 0), (903, [], "", 0),
           (904, [None] + [1.0] * 15, "", 0), (905, [math.inf] + [1.0] * 15, "", 0), (None, [1.0] * 16, "", 0)]
    return spark.createDataFrame(rows + rows[:2] + odd, SCHEMA)


def test_nearest_equal_a_full_scan(spark, vectors, made_up):
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), query_block=4, row_block=100).collect()
    x = made_up.astype(float)
    want = set()
    for q in range(0, 700, 50):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(700), far)) if i != q][:10]
        want |= {(q, r, int(i)) for r, i in enumerate(order, 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == want
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(none, none).count() == 0


def test_links_equal_all_pairs(spark, vectors, made_up):
    found = {r.vec_id: r for r in link_vectors(vectors, shards=3).collect()}
    x = made_up / np.linalg.norm(made_up, axis=1, keepdims=True)
    near = (x.astype(float) @ x.T.astype(float)) >= 0.95
    np.fill_diagonal(near, False)
    assert [found[i].n_links for i in range(700)] == near.sum(1).tolist()
    label = list(range(700))
    for i, j in zip(*np.nonzero(near), strict=True):
        a, b = sorted((label[i], label[j]))
        label = [a if v == b else v for v in label]
    assert [found[i].component_id for i in range(700)] == label
    assert all(found[i].kept and not found[i].n_links for i in range(900, 906))
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_with_many_copies_and_small_shards(spark):
    """Vectors made up for this test: a third are one vector, a third are near it."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 16))
    x[:200] = x[0]
    x[200:400] = x[0] + rng.normal(size=(200, 16)) * 0.05
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in link_vectors(table, shards=1, shard_bytes=20_000).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [found[i].n_links for i in range(600)] == (near.sum(1) - 1).tolist()
    assert {found[i].component_id for i in range(400)} == {0}


def test_a_large_group_is_not_held_as_pairs():
    rng = np.random.default_rng(5)
    x = 1 + rng.normal(size=(5000, 8)) * 0.01
    shard = np.arange(5000), np.ones(5000, int), x, np.full((1, 5000, 24), -1, np.int32)
    tracemalloc.start()
    found = tile_links(shard, shard, True, 0.95)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found.n_links == 4999).all() and set(found.other) == {0}
    assert peak < 5000 * 5000 / 2 * 8  # one number for each pair


def test_rare_links_are_found_where_the_graph_misses_them():
    """Two shards share three near copies, and their graphs lead nowhere."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 32))
    x[[2500, 3100, 3990]] = x[[7, 900, 1500]] + 0.001
    broken = np.full((1, 2000, 24), -1, np.int32)
    one, two = ((np.arange(k, k + 2000), np.ones(2000, int), x[k:k + 2000], broken) for k in (0, 2000))
    found = tile_links(one, two, False, 0.95)
    assert dict(zip(found.vec_id, found.n_links, strict=True)) == dict.fromkeys([7, 900, 1500, 2500, 3100, 3990], 1)


def test_most_vectors_walk_and_find_their_links():
    """Vectors made up for this test: 2 % have one near copy, so that links are rare."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(6000, 32))
    x[5880:] = x[:120] + rng.normal(size=(120, 32)) * 0.2
    x = rng.permutation(x / np.linalg.norm(x, axis=1, keepdims=True))
    tally = Tally(x, np.ones(len(x)), 0.95)
    counts = tally.add(*walk_links(tally, np.arange(6000), slice(0, 6000), build_graph(x.astype(np.float32))))
    near = (x @ x.T >= 0.95).sum(1) - 1
    assert near.sum() > 100 and (counts <= near).all()
    assert counts.sum() >= 0.97 * near.sum()
    assert tally.scanned.mean() < 0.01


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_components_that_are_pairs_need_no_round(spark):
    """Each job's shuffles hold threads on the driver for a while."""
    links = spark.createDataFrame([(2 * i, 2 * i + 1) for i in range(50)], "a long, b long")
    spark.sparkContext.setJobGroup("pairs", "links that are stars already")
    try:
        parts = connected_components(links)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("pairs")) <= 8
    assert {(r.node, r.component) for r in parts.collect()} == {(i, i - i % 2) for i in range(100)}
