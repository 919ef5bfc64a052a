"""Window operators over ``Window.partitionBy(by).orderBy(order)``.

These are the direct forms: every row of a group is processed by one task,
which is right when groups are many and bounded.  For groups that may be huge
(a handful of regions, one very active customer) use the chunked forms in
:mod:`rivulet.operators.ordered`, which give the same results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.ordered import OrderSpec, sort_columns


def _w(by: Sequence[str], order: OrderSpec):
    return Window.partitionBy(*by).orderBy(*sort_columns(order))


def number_rows(df: DataFrame, by: Sequence[str], order: OrderSpec, out: str = "row_num") -> DataFrame:
    return df.withColumn(out, F.row_number().over(_w(by, order)))


def rank_rows(df: DataFrame, by: Sequence[str], order: OrderSpec, out: str = "rank",
              dense: bool = False) -> DataFrame:
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(out, fn.over(_w(by, order)))


def shift(df: DataFrame, col: str, by: Sequence[str], order: OrderSpec, offset: int,
          out: str) -> DataFrame:
    """Value of the row ``offset`` rows later (negative: earlier) in the group."""
    w = _w(by, order)
    fn = F.lead(col, offset) if offset >= 0 else F.lag(col, -offset)
    return df.withColumn(out, fn.over(w))


def running(df: DataFrame, col: str, by: Sequence[str], order: OrderSpec, agg: str = "sum",
            out: str | None = None) -> DataFrame:
    """Running sum, avg or count from the group's first row to the current one."""
    w = _w(by, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out or f"running_{agg}", getattr(F, agg)(col).over(w))


def first_last(df: DataFrame, col: str, by: Sequence[str], order: OrderSpec) -> DataFrame:
    """First and last value in each group, also when they are null."""
    w = _w(by, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns({f"first_{col}": F.first(col, ignorenulls=False).over(w),
                           f"last_{col}": F.last(col, ignorenulls=False).over(w)})


def moving(df: DataFrame, col: str, by: Sequence[str], order: OrderSpec, preceding: int,
           agg: str = "avg", out: str | None = None) -> DataFrame:
    """Aggregate over the ``preceding`` rows before and the current row."""
    w = _w(by, order).rowsBetween(-preceding, Window.currentRow)
    return df.withColumn(out or f"moving_{agg}", getattr(F, agg)(col).over(w))


def rolling_days(df: DataFrame, col: str, date_col: str, by: Sequence[str] = (),
                 preceding: int = 7, out: str = "rolling") -> DataFrame:
    """Sum over the calendar days from ``preceding`` days before through the
    row's day (both included).  Rows are summed per day first, so the window
    runs over one row per (group, day)."""
    daily = df.groupBy(*by, date_col).agg(F.sum(col).alias(col))
    w = (Window.partitionBy(*by).orderBy(F.unix_date(F.col(date_col)))
         .rangeBetween(-preceding, Window.currentRow))
    return daily.withColumn(out, F.sum(col).over(w))


def top_n_per_group(df: DataFrame, by: Sequence[str], order: OrderSpec, n: int,
                    out: str = "position") -> DataFrame:
    """The first ``n`` rows per group.  ``row_number() <= n`` plans as a
    partial group limit before the shuffle, so at most n rows per group leave
    each map task."""
    return (df.withColumn(out, F.row_number().over(_w(by, order)))
            .filter(F.col(out) <= n))


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int,
               out: str = "session_no") -> DataFrame:
    """Number sessions per key: a new one starts after a pause longer than the gap."""
    w = Window.partitionBy(key).orderBy(ts)
    prev = F.lag(ts, 1).over(w)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    flag = F.when(prev.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    return (df.withColumn("_new", flag)
            .withColumn(out, F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_new"))


def retention(df: DataFrame, key: str, period: Column) -> DataFrame:
    """Active keys per (first-seen period, periods since first seen)."""
    p = df.select(key, period.alias("_period")).filter(F.col(key).isNotNull() & F.col("_period").isNotNull())
    first = p.groupBy(key).agg(F.min("_period").alias("cohort"))
    return (p.join(first, key).groupBy("cohort", (F.col("_period") - F.col("cohort")).alias("since"))
            .agg(F.countDistinct(key).alias("active")))
