"""Grouped counts, sums, frequency tables and their set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per key (partial aggregate in each map task, then one shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, out: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(col).alias(out or f"sum_{col}"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based position.

    Plans as a per-partition top-k and a merge of at most k rows per
    partition, so it never sorts the whole input in one place.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def most_common(df: DataFrame, col: str, n: int, out: str = "count") -> DataFrame:
    """The ``n`` most frequent values, by count descending then value ascending."""
    counts = count_by(df, [col], out)
    return top_k(counts, [F.col(out).desc(), F.col(col).asc()], n).select(
        "position", col, out)


def key_skew(df: DataFrame, key: Column, top: int = 10) -> DataFrame:
    """The heaviest keys and their share of all rows.

    Rows with a null key count in the total but form no group.  Output:
    position, key, rows, share.
    """
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = (df.select(key.alias("key")).filter(F.col("key").isNotNull())
              .groupBy("key").agg(F.count(F.lit(1)).alias("rows")))
    ranked = top_k(counts, [F.col("rows").desc(), F.col("key").asc()], top)
    # The total is one row, so broadcasting it is bounded by construction.
    return (ranked.crossJoin(F.broadcast(total))
            .select("position", "key", "rows",
                    (F.col("rows") / F.col("_total")).alias("share")))


def singletons(df: DataFrame, group: Sequence[str], token: str,
               order: Sequence[str]) -> DataFrame:
    """Tokens that occur exactly once per group, with their position columns.

    One aggregate keyed on (group, token); the map-side partial step folds
    repeated tokens before the shuffle.
    """
    first = F.min(F.struct(*order)).alias("_first")
    agg = (df.groupBy(*group, token)
           .agg(F.count(F.lit(1)).alias("_n"), first)
           .filter(F.col("_n") == 1))
    return agg.select(*group, token, *[F.col(f"_first.{o}").alias(o) for o in order])


def _bag_counts(df: DataFrame, keys: Sequence[str], in_first: Column) -> DataFrame:
    """Rows per key in the first bag (``in_first`` holds) and in the second, in one pass."""
    first = F.count_if(in_first)
    return df.groupBy(*keys).agg(first.alias("_a"), (F.count(F.lit(1)) - first).alias("_b"))


def bag_intersect(df: DataFrame, keys: Sequence[str], in_first: Column,
                  count: str = "count") -> DataFrame:
    """Keys in both bags with the smaller of the two counts."""
    smaller = F.least("_a", "_b").alias(count)
    return _bag_counts(df, keys, in_first).select(*keys, smaller).filter(F.col(count) > 0)


def bag_union(df: DataFrame, keys: Sequence[str], in_first: Column,
              count: str = "count") -> DataFrame:
    """Keys in either bag with the larger count, not the sum."""
    return _bag_counts(df, keys, in_first).select(*keys, F.greatest("_a", "_b").alias(count))


def fill_with_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls in each column by that column's mean over non-null values.

    The means are one row, so the broadcast join that attaches them is
    bounded regardless of input size.  Filled columns become double.
    """
    means = df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(means))
    out = [F.coalesce(F.col(c).cast("double"), F.col(f"_mean_{c}")).alias(c)
           if c in cols else F.col(c) for c in df.columns]
    return joined.select(*out)
