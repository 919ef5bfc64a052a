"""Token ids as Arrow files of equal-length sequences.

Each file is an Arrow IPC file whose batches hold two fixed-size-list columns:
``ids`` (unsigned 16-bit where the vocabulary allows it, else 32-bit) and
``mask`` (false in the padding of the last sequence).  Fixed sizes make the
place of any sequence known without an index, so a memory-mapped file gives it
without copying.  A second, small file beside it lists the documents with
their first id and number of ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .encoding import binary_rows, with_end, word_tokenizer
from .words import in_chunks

FILES = "part int, path string, n_docs long, n_ids long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


@contextmanager
def _written(path: str, schema: pa.Schema) -> Iterator[pa.RecordBatchFileWriter]:
    """A file that appears under its name only once it is whole, so that a
    repeated or parallel attempt of a task does no harm."""
    files, path = _file_system(path)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with files.open_output_stream(part) as out, pa.ipc.new_file(out, schema) as writer:
        yield writer
    files.move(part, path)


class TokenFile:
    """Random access to one file of sequences."""

    def __init__(self, path: str):
        files, path = _file_system(path)
        local = isinstance(files, pafs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))
        self.length = self.reader.schema.field("ids").type.list_size
        self.rows = self.reader.get_batch(0).num_rows if self.reader.num_record_batches else 1

    def _column(self, batch: int, name: str) -> pa.Array:
        return self.reader.get_batch(batch)[name]

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of sequence ``i`` as a view of the file, and its mask."""
        k, row = divmod(i, self.rows)
        ids = self._column(k, "ids").values.to_numpy()
        mask = self._column(k, "mask")[row].values.to_numpy(zero_copy_only=False)
        return ids[row * self.length:(row + 1) * self.length], mask

    def span(self, start: int, n: int) -> np.ndarray:
        """``n`` ids of the stream that the sequences make up."""
        size = self.rows * self.length
        if not n:
            return np.empty(0, np.uint16)
        parts = [self._column(k, "ids").values.to_numpy()
                 for k in range(start // size, (start + n - 1) // size + 1)]
        ids = parts[0] if len(parts) == 1 else np.concatenate(parts)
        return ids[start % size:start % size + n]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, length: int = 2048,
                      end_id: int = 2, rows: int = 256) -> DataFrame:
    """Encode all documents (``doc_id``, ``text``) and write their ids, each
    followed by ``end_id``, in ascending order of ``doc_id``.

    ``folder`` must be new and shared by all executors.  Returns a row for each
    file (its place in the order, path, number of documents and of ids), read
    from a table written beside the files.  Null and empty texts are a lone end
    id; null ids come first; rows that share an id lie next to each other; an
    empty table gives no files; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        kind = pa.uint16() if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        schema = pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length)})
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}"
        doc_schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()})
        n_docs = n_ids = 0
        rest = np.empty(0, kind.to_pandas_dtype())
        batches = iter(batches)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        with _written(f"{path}.arrow", schema) as out, _written(f"{path}.docs.arrow", doc_schema) as index:

            def put(ids: np.ndarray) -> None:
                full = -(-len(ids) // length) * length
                mask = np.arange(full) < len(ids)
                out.write_batch(pa.RecordBatch.from_arrays(
                    [pa.FixedSizeListArray.from_arrays(pa.array(x), length)
                     for x in (np.pad(ids, (0, full - len(ids))), mask)], schema=schema))

            for batch in (b for x in ([first], batches) for b in x):
                for chunk in in_chunks(batch, "text"):
                    ids, counts = with_end(*tokenizer.encode(chunk["text"]), end_id)
                    starts = n_ids + np.cumsum(counts) - counts
                    index.write_batch(pa.RecordBatch.from_arrays(
                        [chunk["doc_id"], pa.array(starts), pa.array(counts)], schema=doc_schema))
                    n_docs, n_ids = n_docs + chunk.num_rows, n_ids + len(ids)
                    rest = np.concatenate([rest, ids.astype(rest.dtype)])
                    whole = len(rest) // (rows * length) * rows * length
                    for k in range(0, whole, rows * length):
                        put(rest[k:k + rows * length])
                    rest = rest[whole:]
            if len(rest):
                put(rest)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    spark = docs.sparkSession
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(run, FILES).write.parquet(f"{folder}/files")
    return spark.read.schema(FILES).parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the files that ``write_token_files`` wrote: id, number of
    ids in all documents before it, number of ids, and the ids as 32-bit
    little-endian integers. Each file is read by one task."""
    files = spark.read.schema(FILES).parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file: small however large the files are.
    listed = files.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist(), strict=True):
                tokens = TokenFile(f"{path}.arrow")
                where, inner = _file_system(f"{path}.docs.arrow")
                with where.open_input_file(inner) as source, pa.ipc.open_file(source) as index:
                    for k in range(index.num_record_batches):
                        docs = index.get_batch(k)
                        starts, counts = docs["start"].to_numpy(), docs["n_tokens"].to_numpy()
                        ids = tokens.span(int(starts[0]), int(counts.sum()))
                        yield pa.RecordBatch.from_arrays(
                            [docs["doc_id"], pa.array(starts + base), docs["n_tokens"],
                             binary_rows(ids, counts)], ["doc_id", "start", "n_tokens", "ids"])

    tasks = max(1, files.count())
    return listed.select("part", "path", "base").repartition(tasks, "part").mapInArrow(run, DOCUMENTS)
