"""Hard negatives against brute force, with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rivulet.llm.hard_negatives import integer_scores, mine_hard_negatives, share

SCHEMA = "vec_id long, label int, embedding array<double>, score string, block int"


def brute_force(rows: dict, anchors: list[int], scale: int = 256) -> set:
    """The definition, one anchor at a time, in whole numbers."""
    whole = {i: (label, [math.floor(scale * x) for x in v]) for i, (label, v) in rows.items()}
    out = set()
    for a in anchors:
        label, v = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, other)
                        for i, (other, w) in whole.items() if i != a and len(w) == len(v))
        for top, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -30 * top <= -100 * s[0] <= -90 * top][:10]
            out |= {(a, p, n, i, -top, -s) for n, (s, i, _) in enumerate(fits, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Vectors made up for this test: near groups across labels, ties, zeros and another length."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    rows = {i: (int(rng.integers(0, 4)), (centres[i % 12] + rng.normal(size=8) * 0.6).tolist()) for i in range(400)}
    rows |= {i: (i % 3, rows[20][1]) for i in range(400, 460)}
    rows |= {500: (1, [0.0] * 8), 510: (2, [0.0] * 8), 520: (1, [0.5, 1.0]), 530: (1, [0.5, 0.9]), 540: (2, [0.3, 0.6]),
             550: (1, []), 560: (1, []), 570: (2, [])}
    return rows


def test_negatives_equal_brute_force(spark, rows):
    odd = [(600, None, [1.0] * 8, "", 1), (None, 1, [1.0] * 8, "", 1), (610, 1, None, "", 1),
           (620, 1, [None] + [1.0] * 7, "", 1), (630, 1, [math.nan] * 8, "", 1), (640, 1, [math.inf] * 8, "", 1)]
    table = spark.createDataFrame([(i, label, v, "a", 0) for i, (label, v) in rows.items()]
                                  + [(0, *rows[0], "again", 0)] + odd, SCHEMA)
    found = mine_hard_negatives(table, table.where("vec_id % 10 = 0"), anchor_block=16, row_block=50).collect()
    assert {tuple(r) for r in found} == (want := brute_force(rows, [i for i in rows if i % 10 == 0]))
    assert len(found) == len(want) > 500
    assert {a for a, *_ in want} >= {500, 520, 550}
    none = table.where("false")
    assert mine_hard_negatives(none, none).count() == 0


def test_scores_are_exact_at_every_size():
    for size in (200, 2 ** 20, 2 ** 29):
        a, b = (np.random.default_rng(k).integers(-size, size, (5, 9)) for k in (1, 2))
        assert integer_scores(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(v, w, strict=True)) for w in b] for v in a]
    assert integer_scores(np.array([[2 ** 62]]), np.array([[2 ** 62]])).tolist() == [[2 ** 63 - 1]]
    assert share(np.array([7, -7, 0, 199]), 90).tolist() == [6, -7, 0, 179]
