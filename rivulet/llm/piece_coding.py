"""SentencePiece BPE encoding and decoding by merge rounds on flat arrays.

All distinct spans of a batch lie in one array of symbols.  In each round every
span merges its best pair, all spans at once: the smallest rank of each span is
found by a segmented minimum, its leftmost place is merged, the array is
compacted, and spans without a pair leave.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import SpanTable, expand
from .words import in_chunks, span_hashes, text_bytes

SPACE = "▁"  # how pieces write a space
_NONE = np.int64(1) << 60  # the rank of no pair
ENCODED = "doc_id long, ids array<int>, decoded string"


class PieceCoder:
    """Encodes and decodes with a BPE model file that has byte fallback, the
    identity as its normalizer and a dummy prefix."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as pb

        model = pb.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        norm, trainer = model.normalizer_spec, model.trainer_spec
        if (norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or not trainer.byte_fallback or trainer.model_type != pb.TrainerSpec.BPE
                or trainer.treat_whitespace_as_suffix):
            raise ValueError("the model needs BPE, byte fallback, no normalization and a dummy prefix")
        self.end_id = trainer.eos_id
        pieces = model.pieces
        self.size = len(pieces)
        normal = {p.piece: i for i, p in enumerate(pieces) if p.type == pb.ModelProto.SentencePiece.NORMAL}
        self.byte_ids = np.zeros(256, np.int64)
        self.texts: list[bytes] = []
        for i, p in enumerate(pieces):
            text = b""
            if p.type == pb.ModelProto.SentencePiece.BYTE:
                text = bytes([int(p.piece[3:5], 16)])
                self.byte_ids[text[0]] = i
            elif p.type == pb.ModelProto.SentencePiece.UNKNOWN:
                text = trainer.unk_surface.encode()
            elif i in (normal.get(p.piece),):
                text = p.piece.replace(SPACE, " ").encode()
            self.texts.append(text)
        self.text_sizes = np.array([len(t) for t in self.texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_data = np.frombuffer(b"".join(self.texts), np.uint8)
        self._pairs(normal, [-p.score for p in pieces])
        # The symbol of each character that is a piece; others fall back to bytes.
        self.chars = np.full(0x110000, -1, np.int32)
        for text, i in normal.items():
            if len(text) == 1:
                self.chars[ord(text)] = i
        self.chars[32] = self.chars[ord(SPACE)]
        # Two ASCII characters that no piece holds side by side are never merged.
        self.joined = np.zeros((256, 256), bool)
        self.joined[128:] = self.joined[:, 128:] = True
        for text in normal:
            t = text.replace(SPACE, " ")
            for a, b in zip(t, t[1:], strict=False):
                if ord(a) < 128 and ord(b) < 128:
                    self.joined[ord(a), ord(b)] = True
        # A space follows only spaces within a piece.
        if any(SPACE in text.lstrip(SPACE) for text in normal):
            raise ValueError("pieces with a space after other characters aren't supported")
        self.joined[128:, 32] = False
        self.table = SpanTable(self._encode)

    def _pairs(self, normal: dict[str, int], ranks: list[float]) -> None:
        """The piece and rank that two neighbouring symbols make."""
        keys, made = [], []
        for text, i in normal.items():
            for k in range(1, len(text)):
                a, b = normal.get(text[:k]), normal.get(text[k:])
                if a is not None and b is not None:
                    keys.append(a * self.size + b)
                    made.append(i)
        order = np.argsort(keys)
        self.pair_keys = np.array(keys, np.int64)[order]
        self.pair_made = np.array(made, np.int32)[order]
        self.ranks = np.array(ranks).astype(np.int64)
        rank = self.ranks[self.pair_made]
        # Whether all pairs that a piece can be part of rank behind the piece itself;
        # then merging all its places in a span at once gives what one by one gives.
        best = np.full(self.size, _NONE)
        np.minimum.at(best, self.pair_keys // self.size, rank)
        np.minimum.at(best, self.pair_keys % self.size, rank)
        self.at_once = best > self.ranks

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair."""
        key = left.astype(np.int64) * self.size + right
        key[(left < 0) | (right < 0)] = -1
        k = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        made = self.pair_made[k]
        return np.where(self.pair_keys[k] == key, self.ranks[made], _NONE), made

    def _merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left; ``owner`` is the span of each symbol, ascending.
        Returns the symbols and their owners. Symbols below 0 never merge."""
        done = []
        rank, made = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int32)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner], made[inner] = self._ranked(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(starts, len(symbols)))
            least = np.minimum.reduceat(rank, starts)
            live = np.repeat(least < _NONE, sizes)
            if not live.all():
                done.append((symbols[~live], owner[~live]))
                symbols, owner, rank, made = symbols[live], owner[live], rank[live], made[live]
                sizes, least = sizes[least < _NONE], least[least < _NONE]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(least, sizes))
            new = np.concatenate([[True], owner[at[1:]] != owner[at[:-1]]])
            # Besides each span's leftmost place, others of the same piece where that is safe;
            # of places that overlap, every second one of the run.
            first = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
            run = np.concatenate([[True], (np.diff(at) != 1) | new[1:]])
            place = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[new | (self.at_once[made[at]] & (made[at] == made[at[first]]) & (place % 2 == 0))]
            symbols[at] = made[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbols, owner, rank, made = symbols[keep], owner[keep], rank[keep], made[keep]
            # Only the pairs beside the merged symbols are new.
            near = np.unique(np.concatenate([at, at[at > 0] - 1]))
            rank[near] = _NONE
            near = near[near < len(symbols) - 1]
            near = near[owner[near] == owner[near + 1]]
            rank[near], made[near] = self._ranked(symbols[near], symbols[near + 1])
        symbols, owner = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def _encode(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [s.decode() for s in spans]
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        symbols = self.chars[points]
        unknown = symbols < 0
        symbols[unknown] = -1 - points[unknown].astype(np.int32)
        symbols, owner = self._merge(symbols, np.repeat(np.arange(len(texts)), sizes))
        counts = np.ones(len(symbols), np.int64)
        lost = np.flatnonzero(symbols < 0)
        raw = [chr(-1 - int(s)).encode() for s in symbols[lost]]
        counts[lost] = [len(b) for b in raw]
        ids = np.repeat(symbols, counts)
        ids[expand((np.cumsum(counts) - counts)[lost], counts[lost])] = self.byte_ids[list(b"".join(raw))]
        return ids, np.bincount(owner, counts, len(texts)).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order and their number for each text."""
        data, offsets = text_bytes(texts)
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(full)])
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~self.joined[data[:-1], data[1:]]
        # A space written as its own sign in the text may merge with the next one.
        sign = np.flatnonzero((data[2:-1] == 0x81) & (data[1:-2] == 0x96) & (data[:-3] == 0xE2)) + 3
        cut[sign] = False
        cut[offsets] = True
        borders = np.flatnonzero(cut)
        starts, ends = borders[:-1], borders[1:]
        hashes = span_hashes(data, starts, [ends])[0]
        return self.table.ids_of(data, starts, ends, hashes, np.searchsorted(starts, offsets))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The text of each run of ids, without the dummy prefix; bytes that
        aren't UTF-8 become the replacement character."""
        sizes = self.text_sizes[ids]
        data = self.text_data[expand(self.text_starts[ids], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        first = np.minimum(starts, max(len(data) - 1, 0))
        starts = starts + ((starts < ends) & (data[first] == 32) if len(data) else 0)
        raw = data.tobytes()
        return pa.array([raw[a:b].decode(errors="replace")
                         for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.string())


@lru_cache(maxsize=2)
def piece_coder(path: str) -> PieceCoder:
    """One coder and table of spans for each Python worker."""
    return PieceCoder(path)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """The ids of every whole text (``doc_id``, ``text``) with the end id last,
    and the text that these ids decode to.

    Ids equal those of the sentencepiece library without sampling.  Null and
    empty texts are a lone end id and decode to the empty text; repeated rows
    and null ids are kept; an empty table gives no rows; other columns are
    ignored.  Nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model_path)
        for batch in batches:
            for chunk in in_chunks(batch, "text"):
                ids, counts = coder.encode(chunk["text"])
                ids, counts = np.insert(ids, np.cumsum(counts), coder.end_id), counts + 1
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [chunk["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32))),
                     coder.decode(ids, counts)], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)
