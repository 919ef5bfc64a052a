"""Removing copies and keeping the newest version of a key.

Both run as hash aggregates with a map-side partial step, so a key that holds
a large share of the rows is collapsed inside each map task before the
shuffle; no group is ever gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_NAME = ("topic", "partition", "offset")


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Drop repeated rows. Without keys, rows equal in every column (two nulls
    count as equal) are one. With keys, use only when rows sharing the keys are
    exact copies; otherwise use :func:`latest_per_key` for a deterministic
    survivor."""
    return df.distinct() if not keys else df.dropDuplicates(list(keys))


def distinct_records(df: DataFrame, name: Sequence[str] = RECORD_NAME) -> DataFrame:
    """One row per topic record; redelivered copies share (topic, partition, offset)."""
    return df.dropDuplicates(list(name))


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order_by: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the row with the greatest ordering tuple.

    ``order_by`` is compared left to right; null ranks below any value.
    Output has the input's columns in the input's order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    order_struct = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    winner = F.max_by(F.struct(*rest), order_struct).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, "_w.*").select(*df.columns)
