"""Fingerprints that stay similar when a text is edited.

Triplets of a text's bytes are hashed into buckets and counted.  Each bucket is noted by the
quarter that its count falls into among all buckets, two bits each, with the text's length before
them.  Two fingerprints differ by the sum of these steps.  Unrelated texts reach a known
difference, at which the score ends: likeness falls from 1 to 0 there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .words import in_chunks, text_bytes

BUCKETS = 512
REACH = (3, 6)          # places of a triplet's second and third byte after its first
UNRELATED = 1.25        # mean difference of two unrelated buckets, in quarters
LENGTH_STEPS = 8        # steps of the length for each doubling
_LENGTH_WEIGHT = BUCKETS // 100


def triplet_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed byte triplets, a row for each text, and the texts' lengths in bytes.
    Zeros stand for bytes after a text's end."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    left = np.repeat(offsets[1:], sizes) - np.arange(len(data))
    padded = np.concatenate([data, np.zeros(REACH[1], np.uint8)]).astype(np.uint32)
    h = padded[:len(data)] * np.uint32(0x9E3779B1)
    for k, factor in zip(REACH, (0x85EBCA77, 0xC2B2AE3D), strict=True):
        h ^= np.where(left > k, padded[k:len(data) + k], 0).astype(np.uint32) * np.uint32(factor)
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x2C1B3C6D)
    h ^= h >> np.uint32(12)
    owner = np.repeat(np.arange(len(sizes)) * BUCKETS, sizes)
    counts = np.bincount(owner + h % np.uint32(BUCKETS), minlength=len(sizes) * BUCKETS)
    return counts.reshape(-1, BUCKETS), sizes


def fingerprints(texts: pa.Array) -> list[str]:
    """Three hexadecimal digits for the length and 256 for the buckets; a null is empty."""
    counts, sizes = triplet_counts(texts)
    borders = np.sort(counts, 1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarters = sum((counts > borders[:, k:k + 1]).astype(np.uint8) for k in range(3)).reshape(len(counts), -1, 4)
    packed = (quarters << np.array([6, 4, 2, 0], np.uint8)).sum(2, dtype=np.uint8)
    steps = np.rint(np.log2(sizes + 1) * LENGTH_STEPS).astype(int)
    return [f"{step:03x}{row.tobytes().hex()}" for step, row in zip(steps.tolist(), packed, strict=True)]


def likeness(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """For pairs of fingerprints 1 if they are equal, falling to 0 where texts are unrelated."""
    def opened(prints: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(bytes.fromhex("".join(p[3:] for p in prints)), np.uint8).reshape(len(prints), -1, 1)
        return (raw >> np.array([6, 4, 2, 0], np.uint8) & 3).astype(int), np.array([int(p[:3], 16) for p in prints], int)

    (x, m), (y, n) = opened(a), opened(b)
    steps = np.abs(x - y).sum((1, 2)) + _LENGTH_WEIGHT * np.abs(m - n)
    return 1 - np.minimum(steps / (UNRELATED * BUCKETS), 1)


def fingerprint_texts(table: DataFrame, columns: Sequence[str] = ("text",)) -> DataFrame:
    """Fingerprints of whole texts in one or more ``columns``.

    Each text column makes way for ``<column>_fingerprint``; those after the first also get
    ``<column>_likeness``, a number from 0 to 1 for how alike it is to the first.  Equal texts have
    equal fingerprints and a likeness of 1.  A null text counts as empty; repeated rows and all
    other columns are kept, but for those with a result's name; an empty table gives no rows.
    Nothing is shuffled.
    """
    new = [StructField(f"{c}_fingerprint", StringType()) for c in columns]
    new += [StructField(f"{c}_likeness", DoubleType()) for c in columns[1:]]
    others = [f for f in table.schema if f.name not in {*columns, *(n.name for n in new)}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, columns[0], 1 << 20):
                prints = [[p for part in in_chunks(chunk.select([c]), c, 1 << 20) for p in fingerprints(part[c])]
                          for c in columns]
                alike = [pa.array(likeness(prints[0], p)) for p in prints[1:]]
                yield pa.RecordBatch.from_arrays(
                    [*(chunk[f.name] for f in others), *(pa.array(p, pa.string()) for p in prints), *alike],
                    [*(f.name for f in others), *(n.name for n in new)])

    return table.select(*(f"`{f.name}`" for f in others), *columns).mapInArrow(run, StructType([*others, *new]))
