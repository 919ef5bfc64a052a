"""Words and word windows of whole texts as 64-bit hashes, computed on arrays.

A batch of texts is handled as one byte buffer: word borders come from a byte
class table, word hashes from prefix sums of a polynomial in an odd base, so
no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"
# Bytes that separate words made of ASCII letters, digits and any non-ASCII character.
NOT_ALNUM = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240301)).integers(
    1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: list[np.ndarray],
                fold_case: bool = False) -> list[np.ndarray]:
    """For each array of stops the hashes of the bytes from ``starts`` to it."""
    codes = _BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    n = len(data)
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * up[:n], out=sums[1:])
    return [mix((sums[stop] - sums[starts]) * down[starts] + (stop - starts).astype(np.uint64))
            for stop in stops]


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    data: np.ndarray      # bytes of all texts
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    hashes: np.ndarray    # 64-bit hash of each word
    first: np.ndarray     # for each text the index of its first word, and one more at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every run of ``size`` words that
        lies within one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        h = np.zeros(n, np.uint64)
        for k in range(size):
            h *= _STEP
            h += self.hashes[k:k + n]
        left = np.repeat(self.first[1:], self.counts)[:n] - np.arange(n)
        at = np.flatnonzero(left >= size)
        return at, mix(h[at] + np.uint64(size))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its offsets; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, separators: bytes = SPACES, fold_case: bool = False,
               prefixes: tuple[int, ...] = (), breaks: np.ndarray | None = None) -> Words | tuple[Words, list[np.ndarray]]:
    """Words of each text: the longest runs without a separator byte.

    ``fold_case`` treats A-Z as a-z. ``prefixes`` also returns, for each given
    length, the hash of each word's first bytes up to that length. ``breaks``
    is a table of byte pairs between which a word ends and another begins.
    """
    data, offsets = text_bytes(texts)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    w = inside[data]
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.empty(n, bool)
    before[:1] = False
    before[1:] = w[:-1]
    if breaks is not None:
        edge[1:-1] |= breaks[data[:-1], data[1:]]
    starts = np.flatnonzero(w & (~before | edge[:n]))
    after = np.empty(n, bool)
    after[-1:] = False
    after[:-1] = w[1:]
    ends = np.flatnonzero(w & (~after | edge[1:])) + 1
    hashes = span_hashes(data, starts, [ends, *(np.minimum(starts + k, ends) for k in prefixes)],
                         fold_case)
    words = Words(data, starts, ends, hashes[0], np.searchsorted(starts, offsets))
    return (words, hashes[1:]) if prefixes else words


def in_chunks(batch: pa.RecordBatch, column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes of text, so that the
    arrays made from them stay small; a longer text is a run of its own."""
    lengths = np.nan_to_num(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False))
    run = ((np.cumsum(lengths) - lengths) // size).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(lengths)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)
