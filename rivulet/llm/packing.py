"""Packing documents into fixed-length training sequences, in their given order.

Each task joins the token ids of its documents into one stream and chooses
where to cut it by dynamic programming.  A cut after a document is free, a cut
after a sentence or inside one costs a penalty in tokens, and a sequence costs
its padding.  The best predecessor of a cut lies in a sliding window of one
sequence length, so a monotone queue finds it in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import binary_rows, with_end, word_tokenizer
from .memory import tidy
from .words import in_chunks

NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id in arrays
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indexes of the cuts that minimise padding plus penalties.

    ``positions`` are the places where a cut may be, ascending, from the start
    of the stream to its end; both ends are always cuts.  Neighbours must lie
    at most ``length`` apart.
    """
    at, extra = positions.tolist(), penalties.tolist()
    n = len(at)
    came = [0] * n
    # Cost up to a cut plus its position: what a later cut minimises over.
    reach = [0] * n
    reach[0] = at[0]
    queue = deque([0])
    for j in range(1, n):
        p = at[j]
        while p - at[queue[0]] > length:
            queue.popleft()
        i = queue[0]
        came[j] = i
        reach[j] = r = reach[i] + length + extra[j]
        while queue and reach[queue[-1]] > r:
            queue.pop()
        queue.append(j)
    cuts, j = [], n - 1
    while j:
        cuts.append(j)
        j = came[j]
    return [0, *reversed(cuts)]


class _Packer:
    """The stream of one task: documents go in, finished pieces come out."""

    def __init__(self, length: int, sentence: int, inside: int, ends_sentence: np.ndarray,
                 sequence: int):
        self.length, self.sentence, self.inside = length, sentence, inside
        self.ends_sentence, self.sequence = ends_sentence, sequence
        self.ids = np.empty(0, np.int32)
        # Of documents with ids in the stream: id, first position (negative once cut), ids in all.
        self.docs = np.empty((0, 3), np.int64)

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        begin = len(self.ids) + np.cumsum(counts) - counts
        self.docs = np.concatenate([self.docs, np.stack([doc_ids, begin, counts], 1)])
        self.ids = np.concatenate([self.ids, ids])

    def take(self, last: bool) -> pa.RecordBatch | None:
        """Pack what is there; the two last sequences wait for what follows."""
        n = len(self.ids)
        if not n:
            return None
        ends = self.docs[:, 1] + self.docs[:, 2]
        penalty = np.full(n + 1, -1, np.int64)
        penalty[np.flatnonzero(self.ends_sentence[self.ids]) + 1] = self.sentence
        penalty[ends] = 0
        penalty[[0, n]] = 0
        # Long stretches without a border get places to cut, too.
        borders = np.flatnonzero(penalty >= 0)
        step = min(32, self.length)
        more = (np.diff(borders) - 1) // step
        if more.any():
            k = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
            penalty[np.repeat(borders[:-1], more) + k * step] = self.inside
        positions = np.flatnonzero(penalty >= 0)
        cuts = positions[choose_cuts(positions, penalty[positions], self.length)]
        if not last:
            cuts = cuts[:-2] if len(cuts) > 3 else cuts[:1]
        done = int(cuts[-1])
        if not done:
            return None
        begins = np.maximum(self.docs[:, 1], 0)
        borders = np.unique(np.concatenate([cuts, begins[begins < done]]))
        at, lengths = borders[:-1], np.diff(borders)
        doc = np.searchsorted(begins, at, side="right") - 1
        seq = np.searchsorted(cuts, at, side="right") - 1
        doc_ids, begin, total = self.docs[doc].T
        out = pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(at - begin), pa.array(lengths), pa.array(total),
             pa.array(self.sequence + seq), pa.array(at - cuts[seq]),
             binary_rows(self.ids[:done], lengths)],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        self.sequence += len(cuts) - 1
        self.ids = self.ids[done:]
        self.docs = self.docs[ends > done] - np.array([0, done, 0])
        return out


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
                   sentence_penalty: int = 2, inside_penalty: int = 8) -> DataFrame:
    """Cut and pack all documents (``doc_id``, ``text``) into sequences of at
    most ``length`` ids.

    Returns a row for each piece: the document, the piece's start in it and its
    length, the document's number of ids (its end id included), the sequence,
    the place in the sequence, and the ids as 32-bit little-endian integers.
    Documents keep the order in which their partition holds them, and no data
    is shuffled; a task pads its last sequence only.  Null and empty texts are
    a lone end id, a null ``doc_id`` stays null, repeated rows are packed each,
    an empty table gives no rows, other columns are ignored.  The memory of a
    task is bounded by a few million ids or its longest document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        packer = _Packer(length, sentence_penalty, inside_penalty, tokenizer.ends_sentence(),
                         TaskContext.get().partitionId() << 33)
        for batch in batches:
            for chunk in in_chunks(batch, "text", 1 << 20):
                ids, counts = with_end(*tokenizer.encode(chunk["text"]), end_id)
                packer.add(chunk["doc_id"].fill_null(NO_ID).to_numpy(), ids, counts)
                if out := packer.take(False):
                    yield out
        if out := packer.take(True):
            yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(run, tokenizes=True), PIECES)
