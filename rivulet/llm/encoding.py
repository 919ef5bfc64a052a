"""Token ids of whole texts, encoding each distinct span of a text only once.

A tokenizer that never joins two spans into one token gives a text the ids of
its spans in order.  So the distinct spans of a batch are found by their
hashes, only spans not seen before are encoded, and the ids of the texts are
gathered from that table.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from .words import find_words


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[i] .. starts[i] + lengths[i] - 1, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class SpanTable:
    """The ids of every span met so far; ``encode`` turns byte strings into lists
    of ids or arrays. It starts afresh once it holds ``most`` spans."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 most: int = 2_000_000):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.index: dict[int, int] = {}
        self.ids = np.empty(1 << 16, np.int32)
        self.bounds = np.zeros(1 << 16, np.int64)

    def _add(self, hashes: list[int], spans: list[bytes]) -> None:
        ids, counts = self.encode(spans)
        n = len(self.index)
        while len(self.bounds) < n + len(spans) + 1:
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        end = self.bounds[n]
        while len(self.ids) < end + len(ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[end:end + len(ids)] = ids
        self.bounds[n + 1:n + len(spans) + 1] = end + np.cumsum(counts)
        self.index.update(zip(hashes, range(n, n + len(spans)), strict=True))

    def ids_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many belong to each text; ``first`` is the
        index of each text's first span, with one more at the end."""
        codes, distinct = pd.factorize(hashes)
        if len(self.index) + len(distinct) > self.most:
            self.clear()
        known = distinct.tolist()
        new = [k for k, h in enumerate(known) if h not in self.index]
        if new:
            where = np.empty(len(distinct), np.int64)
            where[codes] = np.arange(len(codes))
            raw = data.tobytes()
            at = where[new]
            self._add([known[k] for k in new],
                      [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        rows = np.fromiter(map(self.index.__getitem__, known), np.int64, len(known))[codes]
        begin = self.bounds[rows]
        lengths = self.bounds[rows + 1] - begin
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[expand(begin, lengths)], np.diff(total[first])


class WordTokenizer:
    """A ``tokenizers`` file whose tokens span neither white space nor a letter
    and a punctuation mark."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Marks that no contraction and no special token holds beside a letter.
        letters, marks = np.zeros(256, bool), np.zeros(256, bool)
        letters[[*range(65, 91), *range(97, 123)]] = True
        marks[list(b".,;:!?()\"")] = True
        self.breaks = np.outer(letters, marks) | np.outer(marks, letters)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends_word[i] = token.endswith("</w>")
        self.table = SpanTable(self._encode)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum())), counts

    def _encode(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [s.decode() for s in spans]
        # A span of Latin letters is one word, whose last token says so. Many of them are
        # encoded as one text, which is faster.
        plain = np.fromiter((t.isascii() and t.isalpha() or max(t) < "\u0250" and t.lower().isalpha()
                             for t in texts), bool, len(texts))
        words = [t for t, p in zip(texts, plain, strict=True) if p]
        ids, _ = self._ids([" ".join(words[k:k + 500]) for k in range(0, len(words), 500)])
        other_ids, other_counts = self._ids([t for t, p in zip(texts, plain, strict=True) if not p])
        counts = np.empty(len(texts), np.int64)
        counts[plain] = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        counts[~plain] = other_counts
        out = np.empty(len(ids) + len(other_ids), np.int32)
        mine = np.repeat(plain, counts)
        out[mine], out[~mine] = ids, other_ids
        return out, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order and their number for each text."""
        w = find_words(texts, breaks=self.breaks)
        return self.table.ids_of(w.data, w.starts, w.ends, w.hashes, w.first)

    def ends_sentence(self) -> np.ndarray:
        """For each id whether its token closes a sentence."""
        marks = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            marks[i] = token.removesuffix("</w>")[-1:] in (".", "!", "?")
        return marks


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer and table of spans for each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append an end id to each text."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def id_bytes(ids: np.ndarray) -> memoryview:
    """Ids as little-endian unsigned 32-bit integers."""
    return memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")


def binary_rows(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value of 32-bit ids for each run of ``counts`` ids."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * 4
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(counts),
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(id_bytes(ids))]).cast(pa.binary())
