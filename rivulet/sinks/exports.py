"""Exports for partners: one file for each key, with a manifest of sizes and checksums."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MANIFEST = "key string, path string, messages long, bytes long, sha256 string"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


class KeyFile:
    """A file under way; it takes its final name once it is whole, so a repeated task
    can't mix with an earlier attempt."""

    def __init__(self, folder: str, key: str):
        self.key, self.messages, self.size, self.digest = key, 0, 0, hashlib.sha256()
        self.path = f"{folder}/{hashlib.sha256(key.encode()).hexdigest()}"
        self.store, self.place = open_store(self.path)
        self.draft = f"{self.place}.{TaskContext.get().taskAttemptId()}"
        self.out = self.store.open_output_stream(self.draft)

    def add(self, messages: list[bytes]) -> None:
        data = b"".join(m + b"\n" for m in messages)
        self.messages += len(messages)
        self.size += len(data)
        self.digest.update(data)
        self.out.write(data)

    def close(self) -> tuple:
        self.out.close()
        self.store.move(self.draft, self.place)
        return self.key, self.path, self.messages, self.size, self.digest.hexdigest()


def export_by_key(rows: DataFrame, folder: str, key: str, content: str, order: Sequence[str]) -> DataFrame:
    """Write the ``content`` (binary) of all rows with one ``key`` (text, not null) to a file of
    their own under ``folder``, in ``order``, each followed by a line feed.

    Returns the manifest, which is written beside the files. ``folder`` must be new and shared
    by all executors. A file is written as its rows stream by, sorted, so the size of a key
    takes time but no memory. Files are named by a hash of the key; keys are told apart exactly.
    """
    spark = rows.sparkSession
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    store, place = open_store(f"{folder}/files")
    store.create_dir(place, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, done = None, []
        for batch in batches:
            keys, messages = batch["key"].to_pylist(), batch["content"].to_pylist()
            start = 0
            for stop in range(1, len(keys) + 1):
                if stop < len(keys) and keys[stop] == keys[start]:
                    continue
                if file is None or file.key != keys[start]:
                    done += [file.close()] if file else []
                    file = KeyFile(f"{folder}/files", keys[start])
                file.add(messages[start:stop])
                start = stop
        done += [file.close()] if file else []
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], kind) for k, kind in enumerate(kinds)],
                                         ["key", "path", "messages", "bytes", "sha256"])

    (rows.select(F.col(key).alias("key"), *order, F.col(content).alias("content"))
     .repartition("key").sortWithinPartitions("key", *order).select("key", "content")
     .mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest"))
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
