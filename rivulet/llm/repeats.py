"""Removal of word passages that an earlier document holds already.

Every document is an index of fixed, non-overlapping blocks of words.  A window
of twice the block length less one always contains such a block, so only
windows around a block that occurs elsewhere can be repeats.  The blocks go into
a bitmap of fixed size, every rolling window probes it, and what it finds is
extended to whole windows, which are compared by their full hashes.  Windows
that overlap make up the maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .encoding import expand
from .memory import tidy, tidy_group
from .words import Words, find_words, in_chunks, mix

SLOTS = 28         # the bitmap has two to this power of slots
_SEGMENT = 20      # slots in one row while it is made, as a power of two
_TASKS = 256       # input tasks whose slots are drawn into bitmaps together
_CHUNK = 1 << 20   # bytes of text hashed at a time
_LAST = np.iinfo(np.int64).max  # stands for a null doc_id: such documents come last
# Neighbouring windows of one text; ``mark`` tells texts with the same id apart.
RUN = np.dtype([("doc", "<i8"), ("mark", "<i4"), ("first", "<i4"), ("length", "<i4")])
HITS = "bucket int, runs binary, hashes binary"


def _slots(hashes: np.ndarray) -> np.ndarray:
    """Two slots of the bitmap for each hash."""
    return np.concatenate([hashes >> np.uint64(64 - SLOTS), mix(hashes) >> np.uint64(64 - SLOTS)]).astype(np.int64)


def _blocks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``size`` words: place, hash, and whether it is a reference block."""
    at, hashes = words.windows(size)
    return at, hashes, (at - words.first[words.owner[at]]) % size == 0


def _block_bitmaps(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Slots that reference blocks take at least once and at least twice, as bits, and the
    number of words in the corpus."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() // _TASKS
        for batch in batches:
            found, n = [np.empty(0, np.int64)], 0
            for chunk in in_chunks(batch, "text", _CHUNK):
                words = find_words(chunk["text"])
                _, hashes, fixed = _blocks(words, size)
                found.append(_slots(hashes[fixed]))
                n += len(words.hashes)
            slots = np.sort(np.concatenate(found))
            cuts = np.searchsorted(slots, np.arange((1 << SLOTS - _SEGMENT) + 1) << _SEGMENT)
            low = (slots & (1 << _SEGMENT) - 1).astype(np.uint32)
            parts = [(k, low[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in parts] + [-1], pa.int32()), pa.array([group] * (len(parts) + 1), pa.int32()),
                 pa.array([p for _, p in parts] + [b""], pa.binary()),
                 pa.array([0] * len(parts) + [n], pa.int64())], ["segment", "tasks", "slots", "words"])

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        """The slots that some input tasks found in a segment, as bits."""
        counts = np.zeros(1 << _SEGMENT, np.int64)
        for slots in rows.slots:
            counts += np.bincount(np.frombuffer(slots, np.uint32), minlength=1 << _SEGMENT)
        return pd.DataFrame({"segment": rows.segment.iloc[:1], "once": [np.packbits(counts > 0).tobytes()],
                             "twice": [np.packbits(counts > 1).tobytes()], "words": [rows.words.sum()]})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        once, twice = (np.zeros(1 << _SEGMENT - 3, np.uint8) for _ in range(2))
        for more, again in zip(rows.once, rows.twice, strict=True):
            more, again = (np.frombuffer(b, np.uint8) for b in (more, again))
            twice |= again | once & more
            once |= more
        return pd.DataFrame({"segment": rows.segment.iloc[:1], "once": [once.tobytes()],
                             "twice": [twice.tobytes()], "words": [rows.words.sum()]})

    bits = "segment int, once binary, twice binary, words long"
    rows = (docs.select("text").mapInArrow(tidy(mark), "segment int, tasks int, slots binary, words long")
            .groupBy("segment", "tasks").applyInPandas(tidy_group(draw), bits)
            .groupBy("segment").applyInPandas(tidy_group(join), bits))
    once, twice = (np.zeros(1 << SLOTS - 3, np.uint8) for _ in range(2))
    words, width = 0, 1 << _SEGMENT - 3
    # As many rows as the bitmap has segments, however large the corpus.
    for row in rows.toLocalIterator():
        if row.segment < 0:
            words = row.words
        else:
            place = slice(row.segment * width, (row.segment + 1) * width)
            once[place], twice[place] = (np.frombuffer(b, np.uint8) for b in (row.once, row.twice))
    return once, twice, words


def _taken(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)


def _candidates(words: Words, window: int, once: np.ndarray,
                twice: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that hold a block found elsewhere: first word, hash, and the least hash of
    their blocks, which neighbouring windows often share."""
    size = (window + 1) // 2
    at, hashes, fixed = _blocks(words, size)
    slots = _slots(hashes)
    # A document's own block takes its slots once.
    hit = np.where(np.tile(fixed, 2), _taken(twice, slots), _taken(once, slots)).reshape(2, -1).all(0)
    sums = np.zeros(len(words.hashes) + 1, np.int64)
    sums[at[hit] + 1] = 1
    sums = np.cumsum(sums)
    starts, whole = words.windows(window)
    near = sums[starts + window - size + 1] > sums[starts]
    starts, whole = starts[near], whole[near]
    block = np.zeros(len(words.hashes), np.uint64)
    block[at] = hashes
    least = block[starts]
    for k in range(1, window - size + 1):
        np.minimum(least, block[starts + k], out=least)
    return starts, whole, least


def _packed(bucket: np.ndarray, doc: np.ndarray, mark: np.ndarray, place: np.ndarray,
            hashes: np.ndarray | None = None) -> pa.RecordBatch:
    """Windows as one row for each bucket: its runs, and the hashes if there are any."""
    order = np.lexsort((place, mark, doc, bucket))
    bucket, doc, mark, place = bucket[order], doc[order], mark[order], place[order]
    new = np.ones(len(order), bool)
    new[1:] = ((bucket[1:] != bucket[:-1]) | (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1])
               | (place[1:] != place[:-1] + 1))
    at = np.flatnonzero(new)
    runs = np.empty(len(at), RUN)
    runs["doc"], runs["mark"], runs["first"] = doc[at], mark[at], place[at]
    runs["length"] = np.diff(at, append=len(order))
    named = bucket[at]
    cuts = np.flatnonzero(np.diff(named, prepend=-1, append=-1)) if len(at) else np.zeros(1, int)
    spans = list(zip(cuts, cuts[1:], strict=False))
    ends = np.append(at, len(order))
    sorted_ = None if hashes is None else hashes[order]
    return pa.RecordBatch.from_arrays(
        [pa.array(named[cuts[:-1]].astype(np.int32)), pa.array([runs[a:b].tobytes() for a, b in spans], pa.binary()),
         pa.array([None if sorted_ is None else sorted_[ends[a]:ends[b]].tobytes() for a, b in spans], pa.binary())],
        ["bucket", "runs", "hashes"])


def _opened(rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, mark and place of each window of packed rows."""
    runs = np.frombuffer(b"".join(rows.to_pylist()), RUN)
    owner = np.repeat(np.arange(len(runs)), runs["length"])
    return runs["doc"][owner], runs["mark"][owner], expand(runs["first"].astype(np.int64), runs["length"])


def _repeated(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of windows given by document id and hash: which have their like in a smaller
    document, and which belong to the smallest that has them."""
    order = np.lexsort((doc, hashes))
    h, d = hashes[order], doc[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    least = np.repeat(d[new], np.diff(np.append(np.flatnonzero(new), len(h))))
    again = np.empty(len(h), bool)
    again[order] = d > least
    return again, ~again


def _repeat_places(docs: DataFrame, window: int) -> DataFrame:
    """The windows to remove: ``doc_id``, ``mark`` of the text, ``places`` (first window and
    number of windows of each run)."""
    once, twice, total = _block_bitmaps(docs, (window + 1) // 2)
    shared = docs.sparkSession.sparkContext.broadcast((once, twice))  # of fixed size
    buckets = max(8, total // 1_000_000)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = shared.value
        for batch in batches:
            parts, at_row = [], 0
            for chunk in in_chunks(batch, "text", _CHUNK):
                words = find_words(chunk["text"])
                at, hashes, least = _candidates(words, window, once, twice)
                owner = words.owner[at]
                parts.append((owner + at_row, (at - words.first[owner]).astype(np.int32), hashes,
                              (mix(least) % np.uint64(buckets)).astype(np.int64)))
                at_row += chunk.num_rows
            if not parts:
                continue
            owner, place, hashes, bucket = (np.concatenate(v) for v in zip(*parts, strict=True))
            doc, mark = batch["doc_id"].to_numpy()[owner], batch["mark"].to_numpy()[owner]
            # What this batch can tell alone goes no further than to its document.
            again, first = _repeated(doc, hashes)
            yield _packed(doc[again] % buckets, doc[again], mark[again], place[again])
            yield _packed(bucket[first], doc[first], mark[first], place[first], hashes[first])

    def settle(table: pa.Table) -> pa.Table:
        """The windows of one bucket from all batches; repeats go on to their document's bucket."""
        open_ = pc.is_valid(table["hashes"])
        known, rest = table.filter(pc.invert(open_)), table.filter(open_)
        doc, mark, place = _opened(rest["runs"])
        again, _ = _repeated(doc, np.frombuffer(b"".join(rest["hashes"].to_pylist()), np.uint64))
        found = pa.Table.from_batches([_packed(doc[again] % buckets, doc[again], mark[again], place[again])])
        return pa.concat_tables([known.cast(found.schema), found]).select(["bucket", "runs"])

    def gather(table: pa.Table) -> pa.Table:
        """The runs of one bucket, a row for each document."""
        runs = np.sort(np.frombuffer(b"".join(table["runs"].to_pylist()), RUN), order=["doc", "mark"])
        new = np.ones(len(runs) + 1, bool)
        new[1:-1] = (runs["doc"][1:] != runs["doc"][:-1]) | (runs["mark"][1:] != runs["mark"][:-1])
        cuts = np.flatnonzero(new)
        places = np.stack([runs["first"], runs["length"]], 1)
        return pa.table({"doc_id": runs["doc"][cuts[:-1]], "mark": runs["mark"][cuts[:-1]],
                         "places": pa.array([places[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)],
                                            pa.binary())})

    return (docs.mapInArrow(tidy(probe), HITS).repartition(buckets, "bucket").groupBy("bucket")
            .applyInArrow(tidy_group(settle), "bucket int, runs binary").repartition(buckets, "bucket").groupBy("bucket")
            .applyInArrow(tidy_group(gather), "doc_id long, mark int, places binary"))


def _kept_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    owner = words.owner[keep]
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep]
    last = np.ones(len(owner), bool)
    last[:-1] = owner[1:] != owner[:-1]
    sizes = sizes + ~last  # with the space that follows
    data = words.data[np.minimum(expand(starts, sizes), max(len(words.data) - 1, 0))]
    ends = np.cumsum(sizes)
    data[ends[~last] - 1] = 32
    offsets = np.concatenate([[0], ends])[np.searchsorted(owner, np.arange(len(words.first)))]
    return pa.LargeStringArray.from_buffers(len(words.first) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data)).cast(pa.string())


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word within a run of ``window`` words that also starts in a document
    with a smaller id.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept``, the words left, joined by single spaces, and ``rest``, the row's
    other columns.  Words are runs of characters
    other than ASCII white space; runs are judged on the input.  Null and empty
    texts have no words.  Rows with a null id count as the last documents, rows
    with one id don't remove each other's words.  An empty table gives no rows,
    and other columns may have any name.

    The bitmap of reference blocks has a fixed size. In a corpus that fills it,
    more windows are compared by hash, and the result stays the same.
    """
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"),
                      F.hash("text").alias("mark"), "text",
                      F.struct(*others or [F.lit(True).alias("there")]).alias("rest"))
    found = _repeat_places(own.drop("rest"), window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, "text", _CHUNK):
                words = find_words(chunk["text"])
                cover = np.zeros(len(words.hashes) + 1, np.int32)
                for row, places in enumerate(chunk["places"].to_pylist()):
                    if places:
                        at, n = np.frombuffer(places, "<i4").reshape(-1, 2).T
                        np.add.at(cover, words.first[row] + at, 1)
                        np.add.at(cover, words.first[row] + at + n - 1 + window, -1)
                keep = np.cumsum(cover)[:-1] == 0
                sums = np.concatenate([[0], np.cumsum(~keep)])
                doc_ids = chunk["doc_id"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == _LAST), pa.array(words.counts),
                     pa.array(np.diff(sums[words.first])), _kept_texts(words, np.flatnonzero(keep)),
                     chunk["rest"]], ["doc_id", "n_words", "n_removed", "kept", "rest"])

    out = StructType([*(StructField(c, LongType()) for c in ("doc_id", "n_words", "n_removed")),
                      StructField("kept", StringType()), own.schema["rest"]])
    return (own.join(found, ["doc_id", "mark"], "left").select("doc_id", "text", "places", "rest")
            .mapInArrow(tidy(clean), out))
