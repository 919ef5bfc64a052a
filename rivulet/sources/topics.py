"""Message-topic sources.

A topic record has the envelope layout in :data:`rivulet.schemas.ENVELOPE`.
``read_topic`` / ``replay_topic`` use Spark's Kafka connector when it is on the
classpath.  ``stream_envelopes`` / ``read_envelopes`` read the same layout from
Parquet files (a landed copy of a topic), so every downstream transform is the
same whichever way the records arrive.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rivulet.schemas import ENVELOPE


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str | None = None,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Stream one topic. ``options`` carries ``kafka.*`` security settings
    (SASL/TLS) through untouched; they are never logged."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    if starting_offsets:
        reader = reader.option("startingOffsets", starting_offsets)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def replay_topic(spark: SparkSession, servers: str, topic: str,
                 start: Mapping[int, int] | None = None,
                 end: Mapping[int, int] | None = None,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a topic as a bounded table between per-partition offsets
    (start inclusive, end exclusive; defaults earliest and latest)."""
    def offsets(m, default):
        return json.dumps({topic: {str(p): o for p, o in m.items()}}) if m else default

    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", offsets(start, "earliest"))
              .option("endingOffsets", offsets(end, "latest")))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of landed topic records (Parquet with the envelope layout)."""
    return spark.read.schema(ENVELOPE).parquet(path)


def stream_envelopes(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Stream landed topic records from a folder as files arrive (directly in
    the folder or in ``name=value`` subfolders).

    ``file_glob`` restricts the files picked up (e.g. one table's file);
    ``max_files`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream the topic records landed as the table ``<root>/<name>.parquet``, which may be one
    file or a folder of part files."""
    # A plain path must be a folder; a pattern can match either.
    return stream_envelopes(spark, f"{root.rstrip('/')}/{{{name}}}.parquet")
