"""Projections over envelope and payload columns.

All of these compile to a single ``Project`` node, so chaining them costs no
extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_METADATA = ("topic", "partition", "offset", "timestamp")


def decode_envelope(df: DataFrame, keep: Iterable[str] = ENVELOPE_METADATA) -> DataFrame:
    """Key and value bytes as UTF-8 text (null stays null) plus chosen metadata."""
    return df.select(F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"), *keep)


def select_columns(df: DataFrame, names: str | Sequence[str]) -> DataFrame:
    """Keep a configured list of columns, given as a list or comma-separated text."""
    if isinstance(names, str):
        names = [n.strip() for n in names.split(",") if n.strip()]
    return df.select(*[F.col(f"`{n}`") for n in names])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.drop(*names)


def expand_struct(df: DataFrame, col: str, keep: Iterable[str] = ()) -> DataFrame:
    """Lift the fields of struct ``col`` to top-level columns, keeping ``keep``."""
    return df.select(f"{col}.*", *keep)


def tag(df: DataFrame, **constants) -> DataFrame:
    """Add constant columns, such as the source topic."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace ``.`` with ``_`` in top-level column names (one projection).

    Raises if two columns would end up with the same name, compared the way
    Spark resolves names (case-insensitively by default).
    """
    new = [c.replace(".", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n.lower() in seen:
            raise ValueError(f"renaming {old!r} to {n!r} collides with {seen[n.lower()]!r}")
        seen[n.lower()] = old
    return df.toDF(*new)


def classify(value: Column, bands: Sequence[tuple[float | None, float | None, str]],
             default: str) -> Column:
    """Label a number by inclusive bands ``(low, high, label)``; either bound may
    be None for open-ended.  A null value gets ``default``."""
    expr = None
    for low, high, label in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value >= F.lit(low))
        if high is not None:
            cond = cond & (value <= F.lit(high))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def promote(df: DataFrame, paths: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Copy map entries to columns: ``{out: (map_column, key)}``.  Keys may
    contain dots; a missing key gives null."""
    return df.withColumns({out: F.col(m).getItem(k) for out, (m, k) in paths.items()})


def null_safe_equal(a: Column, b: Column) -> Column:
    """True when both are equal or both null; one null is unequal."""
    return a.eqNullSafe(b)


def project(df: DataFrame, *exprs: str | Column) -> DataFrame:
    """SQL expressions or Columns, aliases and nested paths in one select."""
    return df.select(*[F.expr(e) if isinstance(e, str) else e for e in exprs])
