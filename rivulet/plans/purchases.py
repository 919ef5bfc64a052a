"""Purchase analytics: ranks, neighbours, running totals and rolling sums.

Purchases are de-duplicated on ``purchase_id`` (repeated rows are identical
copies).  Groups are region values compared exactly, null being one group,
or customers.  A region holds a large share of all purchases and a few
customers buy very often, so every ordered computation uses the chunked
operators of :mod:`rivulet.operators.ordered` rather than a window over a
whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import neighbors, prefix_sums, ranks, row_numbers
from rivulet.operators.windows import rolling_days, top_n_per_group
from rivulet.session import use_utc
from rivulet.sources.tables import read_table

TIME_ORDER = ["purchased_at", "purchase_id"]
MONEY = "decimal(22,2)"


def distinct_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with repeated identical rows removed (session pinned to UTC)."""
    use_utc(spark)
    # Repeated rows of a purchase are identical copies: a hash-aggregate distinct.
    return read_table(spark, data_dir, "purchases").distinct()


def purchase_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each purchase in its region by amount (nulls first), then purchase id."""
    p = distinct_purchases(spark, data_dir).select("purchase_id", "region", "purchase_amount")
    return row_numbers(p, ["region"], ["purchase_amount", "purchase_id"], out="row_num")


def purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each purchase in its region by amount, ties shared and gaps after ties."""
    p = distinct_purchases(spark, data_dir).select("purchase_id", "region", "purchase_amount")
    return ranks(p, ["region"], "purchase_amount", out="amount_rank")


def purchase_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each purchase in its region by amount, ties shared and no gaps."""
    p = distinct_purchases(spark, data_dir).select("purchase_id", "region", "purchase_amount")
    return ranks(p, ["region"], "purchase_amount", out="amount_dense_rank", dense=True)


def purchase_prev_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the customer's previous and next purchase amounts in time."""
    p = distinct_purchases(spark, data_dir).select(
        "purchase_id", "customer_id", "purchased_at", "purchase_amount")
    n = neighbors(p, ["customer_id"], TIME_ORDER, ["purchase_amount"], back=1, ahead=1)
    return n.select("purchase_id", "customer_id", "purchased_at", "purchase_amount",
                    F.col("_prev1_purchase_amount").alias("prev_amount"),
                    F.col("_next1_purchase_amount").alias("next_amount"))


def purchase_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running decimal total and count of each customer's purchases in time."""
    p = distinct_purchases(spark, data_dir).select(
        "purchase_id", "customer_id", "purchased_at", "purchase_amount")
    amount = F.col("purchase_amount")
    run = prefix_sums(p, ["customer_id"], TIME_ORDER,
                      {"_amount": amount, "_known": F.when(amount.isNotNull(), 1).otherwise(0),
                       "running_count": F.lit(1)})
    return run.select("purchase_id", "customer_id", "purchased_at",
                      F.when(F.col("_known") > 0, F.col("_amount")).cast(MONEY).alias("running_amount"),
                      F.col("running_count").cast("bigint"))


def purchase_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase per region in time: two arg-min/arg-max
    aggregates, merged map-side, so a huge region costs no more than a small one."""
    p = distinct_purchases(spark, data_dir)
    order = F.struct("purchased_at", "purchase_id")
    pick = F.struct("purchase_id", "purchase_amount")
    return (p.groupBy("region")
            .agg(F.min_by(pick, order).alias("_f"), F.max_by(pick, order).alias("_l"))
            .select("region", F.col("_f.purchase_id").alias("first_purchase_id"),
                    F.col("_f.purchase_amount").alias("first_amount"),
                    F.col("_l.purchase_id").alias("last_purchase_id"),
                    F.col("_l.purchase_amount").alias("last_amount")))


def purchase_moving_average(spark: SparkSession, data_dir: str, preceding: int = 2) -> DataFrame:
    """Mean of the non-null amounts of each customer's last three purchases."""
    p = distinct_purchases(spark, data_dir).select(
        "purchase_id", "customer_id", "purchased_at", "purchase_amount")
    n = neighbors(p, ["customer_id"], TIME_ORDER, ["purchase_amount"], back=preceding)
    frame = [F.col("purchase_amount")] + [F.col(f"_prev{i}_purchase_amount")
                                          for i in range(1, preceding + 1)]
    total = sum((F.coalesce(c, F.lit(0)) for c in frame[1:]), F.coalesce(frame[0], F.lit(0)))
    known = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in frame[1:]),
                F.when(frame[0].isNotNull(), 1).otherwise(0))
    avg = F.when(known > 0, total.cast("double") / known)
    return n.select("purchase_id", "customer_id", "purchased_at", avg.alias("moving_avg"))


def daily_sales_rolling_7d(spark: SparkSession, data_dir: str, preceding: int = 7) -> DataFrame:
    """Daily totals, then a range window over one row per date (bounded by the
    number of dates, not purchases)."""
    p = distinct_purchases(spark, data_dir)
    daily = rolling_days(p, "purchase_amount", "purchase_date", preceding=preceding,
                         out="rolling_amount")
    return daily.select("purchase_date", F.col("purchase_amount").cast(MONEY).alias("daily_amount"),
                        F.col("rolling_amount").cast(MONEY).alias("rolling_amount"))


def top_purchases_per_region(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The three largest purchases per region, position 1 to 3."""
    p = distinct_purchases(spark, data_dir).filter(F.col("purchase_amount").isNotNull())
    top = top_n_per_group(p, ["region"], [("purchase_amount", False), "purchase_id"], n)
    return top.select("region", F.col("position").cast("int"), "purchase_id", "purchase_amount")


def region_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimal total amount and purchase count per region."""
    p = distinct_purchases(spark, data_dir)
    return p.groupBy("region").agg(F.sum("purchase_amount").cast(MONEY).alias("total_amount"),
                                   F.count(F.lit(1)).alias("purchases"))


# Reference SQL (DuckDB) over purchases; repeated rows are identical copies.

_P = "WITH p AS (SELECT DISTINCT * FROM purchases)\n"

PURCHASE_ROW_NUMBER_SQL = _P + """
SELECT purchase_id, region, purchase_amount,
       CAST(row_number() OVER (PARTITION BY region
                               ORDER BY purchase_amount ASC NULLS FIRST, purchase_id)
            AS INTEGER) AS row_num
FROM p
"""

PURCHASE_RANK_SQL = _P + """
SELECT purchase_id, region, purchase_amount,
       CAST(rank() OVER (PARTITION BY region ORDER BY purchase_amount ASC NULLS FIRST)
            AS INTEGER) AS amount_rank
FROM p
"""

PURCHASE_DENSE_RANK_SQL = _P + """
SELECT purchase_id, region, purchase_amount,
       CAST(dense_rank() OVER (PARTITION BY region ORDER BY purchase_amount ASC NULLS FIRST)
            AS INTEGER) AS amount_dense_rank
FROM p
"""

PURCHASE_PREV_NEXT_SQL = _P + """
SELECT purchase_id, customer_id, purchased_at, purchase_amount,
       lag(purchase_amount) OVER w AS prev_amount, lead(purchase_amount) OVER w AS next_amount
FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY purchased_at, purchase_id)
"""

PURCHASE_RUNNING_TOTAL_SQL = _P + """
SELECT purchase_id, customer_id, purchased_at,
       CAST(sum(purchase_amount) OVER w AS DECIMAL(22, 2)) AS running_amount,
       count(*) OVER w AS running_count
FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY purchased_at, purchase_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PURCHASE_FIRST_LAST_SQL = _P + """,
o AS (SELECT region, purchase_id, purchase_amount,
             row_number() OVER (PARTITION BY region ORDER BY purchased_at, purchase_id) AS a,
             row_number() OVER (PARTITION BY region
                                ORDER BY purchased_at DESC, purchase_id DESC) AS d
      FROM p)
SELECT f.region, f.purchase_id AS first_purchase_id, f.purchase_amount AS first_amount,
       l.purchase_id AS last_purchase_id, l.purchase_amount AS last_amount
FROM (SELECT * FROM o WHERE a = 1) f
JOIN (SELECT * FROM o WHERE d = 1) l ON f.region IS NOT DISTINCT FROM l.region
"""

PURCHASE_MOVING_AVERAGE_SQL = _P + """
SELECT purchase_id, customer_id, purchased_at,
       CAST(avg(purchase_amount) OVER (PARTITION BY customer_id ORDER BY purchased_at, purchase_id
                                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS moving_avg
FROM p
"""

DAILY_SALES_ROLLING_7D_SQL = _P + """,
d AS (SELECT purchase_date, sum(purchase_amount) AS daily_amount FROM p GROUP BY purchase_date)
SELECT purchase_date, CAST(daily_amount AS DECIMAL(22, 2)) AS daily_amount,
       CAST(sum(daily_amount) OVER (ORDER BY purchase_date
                                    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW)
            AS DECIMAL(22, 2)) AS rolling_amount
FROM d
"""

TOP_PURCHASES_PER_REGION_SQL = _P + """,
r AS (SELECT region, purchase_id, purchase_amount,
             row_number() OVER (PARTITION BY region ORDER BY purchase_amount DESC, purchase_id)
               AS position
      FROM p WHERE purchase_amount IS NOT NULL)
SELECT region, CAST(position AS INTEGER) AS position, purchase_id, purchase_amount
FROM r WHERE position <= 3
"""

REGION_SALES_TOTALS_SQL = _P + """
SELECT region, CAST(sum(purchase_amount) AS DECIMAL(22, 2)) AS total_amount, count(*) AS purchases
FROM p GROUP BY region
"""
