"""Reading embedding columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is neither null, empty nor all zero and has neither
    null nor non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows with a usable vector and an id, once for
    each id; of several vectors with one id the smallest stays."""
    doubles = F.col("embedding").cast("array<double>")
    return (table.select("vec_id", doubles.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def matrix(column) -> np.ndarray:
    """The vectors of a pandas column as rows."""
    return np.array(column.tolist(), float)
