"""Partitioned, sized and bucketed Parquet tables and their catalog entries."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist; other errors surface."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def ensure_table(spark: SparkSession, name: str, schema_ddl: str, partition_by: Sequence[str],
                 location: str, fmt: str = "parquet",
                 properties: dict[str, str] | None = None) -> None:
    """Create a partitioned external table if missing."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}'='{v}'" for k, v in properties.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING {fmt}{parts} "
              f"LOCATION '{location}'{props}")


def sql_literal(value) -> str:
    """A value as a SQL literal; text may hold quotes and backslashes."""
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def sync_partitions(spark: SparkSession, table: str, touched: DataFrame | None = None,
                    at_once: int = 1000) -> None:
    """Register partitions written straight to storage and refresh cached file lists.

    With ``touched``, the partition columns of what was written, only those
    partitions are added, ``at_once`` in a statement, so a commit costs work in
    proportion to what it wrote and no long list is held.  Without it, and for
    partitions with a null value, the table's location is scanned.
    """
    scan = touched is None
    rows = iter(()) if scan else touched.toLocalIterator()
    while some := list(islice(rows, at_once)):
        scan |= any(v is None for row in some for v in row)
        specs = [", ".join(f"`{k}` = {sql_literal(v)}" for k, v in row.asDict().items())
                 for row in some if all(v is not None for v in row)]
        if specs:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(f"PARTITION ({s})" for s in specs))
    if scan:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def describe(spark: SparkSession, table: str) -> DataFrame:
    """Columns of a catalog table: name, lower-case type, partition flag."""
    cols = spark.catalog.listColumns(table)
    return spark.createDataFrame(
        [(c.name, c.dataType.lower(), bool(c.isPartition)) for c in cols],
        "col_name string, data_type string, is_partition boolean")


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], mode: str = "append") -> None:
    """Write ``col=value`` folders, each from few tasks so that its files are few.
    ``overwrite`` replaces only the partitions present in ``df`` (dynamic
    partition overwrite); others are untouched."""
    (df.hint("rebalance", *cols).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def estimated_row_bytes(df: DataFrame, sample_rows: int = 10_000) -> float:
    """Average encoded size of a row from a bounded sample (JSON text length
    as a stand-in for its Parquet footprint before compression)."""
    sample = df.limit(sample_rows).select(F.avg(F.octet_length(F.to_json(F.struct("*")))))
    return float(sample.first()[0] or 1.0)


def write_sized(df: DataFrame, path: str, target_bytes: int = DEFAULT_TARGET_BYTES,
                partition_by: Sequence[str] = (), mode: str = "overwrite",
                compression_ratio: float = 4.0) -> None:
    """Write files near ``target_bytes`` and avoid small files.

    The data is rebalanced into partitions of about the target size
    (adaptive execution splits or merges them by their actual shuffle size),
    and ``maxRecordsPerFile`` caps any one file at the target.  The size is a
    target, not a limit: real files depend on compression.
    """
    spark = df.sparkSession
    row_bytes = max(estimated_row_bytes(df) / compression_ratio, 1.0)
    records = max(int(target_bytes / row_bytes), 1)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(target_bytes))
    try:
        writer = (df.hint("rebalance", *partition_by).write.mode(mode)
                  .option("maxRecordsPerFile", records))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def write_bucketed(df: DataFrame, table: str, n: int, cols: Sequence[str], path: str,
                   fmt: str = "parquet", mode: str = "overwrite",
                   sort: bool = True) -> None:
    """Save a catalog table bucketed (and sorted) on ``cols``, so later joins
    and aggregations on them read co-located buckets without a shuffle."""
    writer = df.write.mode(mode).format(fmt).option("path", path).bucketBy(n, *cols)
    if sort:
        writer = writer.sortBy(*cols)
    writer.saveAsTable(table)


def append_by_day(df: DataFrame, ts_col: str, day_col: str = "day") -> DataFrame:
    """Add the UTC date of ``ts_col`` as the day partition column."""
    return df.withColumn(day_col, F.to_date(F.col(ts_col)))


def publish_kafka(df: DataFrame, servers: str, topic: str,
                  options: dict[str, str] | None = None) -> None:
    """Write a bounded table of messages (``value``, optional ``key`` and
    ``partition``) to a Kafka topic once (Kafka connector required)."""
    cols = [c for c in ("key", "value", "partition") if c in df.columns]
    out = df.select(*[F.col(c).cast("int" if c == "partition" else "binary").alias(c) for c in cols])
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
