"""Merging the small files that streams leave in a partitioned table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.distribution import cut_lineage


def partition_files(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each partition of a table's rows: ``rows``, ``files`` that a reader opens for them,
    and their size in ``bytes``. Reads no data columns but the partition's."""
    return (table.groupBy(*by, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .groupBy(*by).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")))


def compact_partitions(spark: SparkSession, table: str, location: str, by: Sequence[str], target_bytes: int) -> None:
    """Rewrite the partitions of a Parquet catalog table that hold more files than their size
    needs, as files near ``target_bytes``.

    Rows stay as they are, copies too, and partitions that are already compact aren't touched. The
    rows are saved in the checkpoint folder before their partitions are replaced. Nobody else may
    write to the table meanwhile. A folder that a streaming file sink writes to can't be
    compacted, as its readers follow the sink's own list of files.
    """
    wanted = F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1))
    crowded = partition_files(spark.table(table), by).where(F.col("files") > wanted).select(
        *[F.col(b).alias(f"_{b}") for b in by], wanted.alias("_wanted"))
    total = crowded.agg(F.sum("_wanted")).first()[0]
    if not total:
        return
    rows = spark.table(table)
    same = reduce(and_, (F.col(b).eqNullSafe(F.col(f"_{b}")) for b in by))
    # Places in their old files deal rows evenly, and alike when a task is repeated.
    spread = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.col("_wanted"))
    merged = cut_lineage(rows.select("*", "_metadata").join(crowded, same).withColumn("_file", spread)
                         .repartitionByRange(total, *by, "_file").select(*rows.columns))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(location))
    spark.catalog.refreshTable(table)
