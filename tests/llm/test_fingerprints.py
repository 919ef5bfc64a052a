"""Fingerprints: counts against plain Python, and how edits and unrelated texts compare."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from rivulet.llm.fingerprints import BUCKETS, fingerprint_texts, fingerprints, likeness, triplet_counts

# Words made up for these tests.
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "rel", "stat", "ou")]


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def test_every_byte_begins_one_triplet_of_its_own_text():
    texts = ["abcdefgh", "", None, "é", "abcdefgh", "x" * 5000]
    counts, sizes = triplet_counts(pa.array(texts))
    assert counts.sum(1).tolist() == sizes.tolist() == [8, 0, 0, 2, 8, 5000]
    alone = [triplet_counts(pa.array([t], pa.string()))[0][0] for t in texts]
    assert (counts == np.array(alone)).all()  # neighbours don't matter


def test_codes_are_quarters_of_the_counts():
    text = prose(1, 900)
    counts = triplet_counts(pa.array([text]))[0][0]
    code = fingerprints(pa.array([text]))[0][3:]
    bits = "".join(f"{int(c, 16):04b}" for c in code)
    ranked = sorted(counts)
    for k in range(BUCKETS):
        quarter = sum(counts[k] > ranked[q * BUCKETS // 4 - 1] for q in (1, 2, 3))
        assert int(bits[2 * k:2 * k + 2], 2) == quarter


def test_edits_stay_near_and_unrelated_texts_do_not():
    texts = [prose(k, 60 + 40 * k) for k in range(30)]
    words = [t.split() for t in texts]
    few = [" ".join(w[:9] + ["changed"] + w[10:]) for w in words]
    half = [t[:len(t) // 2] + prose(k + 100, 2000)[:len(t) - len(t) // 2] for k, t in enumerate(texts)]
    base, few, half, other = (fingerprints(pa.array(x)) for x in (texts, few, half, texts[1:] + texts[:1]))
    near = [likeness(base, x) for x in (base, few, half, other)]
    assert (near[0] == 1).all() and near[1].min() > 0.8
    assert (near[1] > near[2]).all() and (near[2] > near[3]).all()
    assert all(((x >= 0) & (x <= 1)).all() for x in near)


def test_odd_rows_of_a_table(spark):
    rows = [(1, "one text", "one text", "x"), (1, "one text", None, "x"), (None, None, "", "y"), (3, "", "ß" * 40000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, other string, text_fingerprint string")
    found = fingerprint_texts(table, ["text", "other"]).collect()
    assert [r.doc_id for r in found] == [1, 1, None, 3]
    assert [r.other_likeness for r in found][0] == [r.other_likeness for r in found][2] == 1
    assert found[0].text_fingerprint == found[1].text_fingerprint == found[0].other_fingerprint
    assert fingerprint_texts(table.where("false")).count() == 0
