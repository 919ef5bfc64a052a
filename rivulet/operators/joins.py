"""Joins: plain, null-safe, size-checked lookups, salted and denormalising.

A side is broadcast only after its row count has been checked against a
bound; beyond the bound the join stays a shuffle join, where adaptive
execution can still switch strategy or split skewed partitions at runtime.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
# Bound on the text size of a broadcast side (JSON text over-estimates the
# binary size Spark ships, so the real broadcast stays below this).
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def equi_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Standard join; with ``=`` a null key never matches."""
    return left.join(right, on, how)


def null_safe_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                   right_keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join where two null keys match each other (``<=>``); still a hash or
    sort-merge join, because Spark plans null-safe equality as join keys."""
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Check, with one action, that ``df`` has at most ``max_rows`` rows and about
    ``max_bytes`` of data. Every task counts its own rows; only counts are moved.
    """
    probe = (df.agg(F.count(F.lit(1)).alias("rows"),
                    F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).alias("bytes"))
             .first())
    return probe["rows"] <= max_rows and (probe["bytes"] or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` if it passes :func:`fits_broadcast`, else ``df``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                dim_filter: Column | None = None,
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Filter a dimension and join it to a large table without shuffling the
    large side (when the filtered dimension fits the broadcast bound)."""
    if dim_filter is not None:
        dim = dim.filter(dim_filter)
    return fact.join(bounded_broadcast(dim, max_rows), on, how)


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Keys holding at least ``min_share`` of the non-null rows, so at most
    ``1 / min_share`` of them. The counting is a partial aggregate; only the
    short list of hot keys reaches the driver."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if not total:
        return []
    rows = (counts.filter(F.col("n") >= F.lit(max(1, int(total * min_share))))
            .orderBy(F.col("n").desc()).collect())
    return [r[0] for r in rows]


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                spread_by: Sequence[str], salts: int = 32,
                hot: Sequence | None = None, how: str = "inner") -> DataFrame:
    """Equi-join whose hot keys are spread over ``salts`` tasks.

    Left rows of a hot key get a salt from a hash of ``spread_by`` (stable
    across task retries); the right rows of hot keys are repeated once per
    salt, all other keys use salt 0.  The result equals the plain join.
    ``hot`` defaults to :func:`hot_keys` of the left side.  Right and full
    joins would return unmatched right rows once per salt and are refused.
    """
    if how.replace("_", "").lower() in ("right", "rightouter", "full", "outer", "fullouter"):
        raise ValueError(f"a salted join can't be a {how} join; swap the sides or join plainly")
    if hot is None:
        hot = hot_keys(left, left_key)
    hot = list(hot)
    if not hot:
        return left.join(right, left[left_key] == right[right_key], how)
    is_hot_l = F.col(left_key).isin(hot)
    salt_l = F.when(is_hot_l, F.pmod(F.xxhash64(*spread_by), F.lit(salts))).otherwise(F.lit(0))
    is_hot_r = F.col(right_key).isin(hot)
    salt_r = F.explode(F.when(is_hot_r, F.sequence(F.lit(0), F.lit(salts - 1)))
                       .otherwise(F.array(F.lit(0))))
    l2 = left.withColumn("_salt", salt_l.cast("int"))
    r2 = right.select("*", salt_r.alias("_salt_r"))
    cond = (l2[left_key] == r2[right_key]) & (l2["_salt"] == r2["_salt_r"])
    return l2.join(r2, cond, how).drop("_salt", "_salt_r")


def join_and_count(facts: DataFrame, entities: DataFrame, on: str, by: Sequence[str],
                   entity_key: str | None = None, out: str = "records") -> DataFrame:
    """Count facts per entity and group, for entities present in ``entities``.

    The facts are counted first (partial aggregation collapses hot keys in
    each map task) and only the small count table is joined.
    """
    entity_key = entity_key or on
    counts = facts.filter(F.col(on).isNotNull()).groupBy(on, *by).agg(
        F.count(F.lit(1)).alias(out))
    keys = entities.select(F.col(entity_key).alias(on)).distinct()
    return counts.join(keys, on, "left_semi")


def denormalize(fact: DataFrame, dims: Sequence[tuple[DataFrame, Column | str | list, str]],
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Flatten a star: join each ``(dim, on, how)`` in turn, broadcasting
    dimensions that pass the size check."""
    out = fact
    for dim, on, how in dims:
        out = out.join(bounded_broadcast(dim, max_rows), on, how)
    return out


def matching_rows(rows: DataFrame, others: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join on equal ``columns``; two nulls are equal."""
    named = others.select(*[F.col(c).alias(f"_t_{c}") for c in columns])
    return rows.join(named, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in columns)), how)
