"""Partition-level mapping, redistribution, caching and lineage cuts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_batches(df: DataFrame, factory: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """Apply a function to Arrow record batches on the executors.

    ``factory`` runs once per task on the executor and returns the batch
    function, so clients, models or parsers are opened where the data is and
    never serialized from the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = factory()
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)


def redistribute(df: DataFrame, n: int | None = None, by: Sequence[str] = (),
                 shuffle: bool = True) -> DataFrame:
    """Change the partition count: hash-repartition (optionally on keys) or,
    without a shuffle, merge partitions to lower the count."""
    if not shuffle:
        return df.coalesce(n)
    cols = [F.col(c) for c in by]
    if n is None:
        return df.repartition(*cols)
    return df.repartition(n, *cols)


def materialize(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep a result used more than once in executor memory, spilling to disk."""
    return df.persist(level)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save an intermediate result to the session's checkpoint folder so that
    retries and later steps read it instead of recomputing its lineage."""
    from rivulet.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
