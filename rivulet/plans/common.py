"""Shared plumbing for jobs over landed topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import use_utc
from rivulet.sources.tables import read_table


def records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A landed topic as a batch table (session pinned to UTC)."""
    use_utc(spark)
    return read_table(spark, data_dir, table)


def value_text(col: str = "value"):
    return F.col(col).cast("string")


def distinct_payloads(df: DataFrame, *extra: str) -> DataFrame:
    """One row per (partition, offset) carrying the payload text and the
    metadata columns named in ``extra``.

    Records sharing (topic, partition, offset) are exact copies, so removing
    equal rows is removing copies; as a grouping on all projected columns it
    plans as a hash aggregate (no sort), and the map-side partial step drops
    copies that land in the same task before the exchange.  Projecting first
    keeps the shuffle to the columns the job reads.
    """
    cols = ["partition", "offset", *[c for c in extra if c not in ("partition", "offset")]]
    return df.select(*cols, value_text().alias("value")).distinct()
