"""New, retained and returned viewers of each week, from stored weekly summaries.

A week's viewers are kept as one theta sketch: a set summary of fixed size whose
unions, intersections and differences can be counted.  New events are merged into
the sketches of their weeks, so past events are never read again, and late or
repeated ones change nothing beyond what they add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.distribution import cut_lineage
from rivulet.plans.viewing import VIEWER_WEEKS_SQL, timed_events
from rivulet.session import scratch_path, use_utc
from rivulet.sources.topics import stream_table
from rivulet.streaming.runner import run, run_until_drained

# A sketch keeps up to 2^16 hashes (about 0.5 MB): exact up to that many viewers, beyond it
# counts have a standard error of 0.4 % of all viewers up to that week.
SKETCH_SIZE_LOG2 = 16
SUMMARY_SCHEMA = "viewers binary, week date"


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored sketches, one row per week."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def add_to_summaries(events: DataFrame, path: str) -> None:
    """Merge viewing events into the sketches of their weeks; other weeks aren't touched.

    Adding the same events again leaves the sketches as they are, so a load can be repeated after
    a failure.
    """
    spark = events.sparkSession
    # Sketches skip empty texts, so every userid gets a letter in front.
    new = (events.groupBy(F.to_date(F.date_trunc("week", "event_time")).alias("week"))
           .agg(F.theta_sketch_agg(F.concat(F.lit("u"), "userid"), SKETCH_SIZE_LOG2).alias("viewers")))
    new = cut_lineage(new.select("viewers", "week"))
    new.where("false").write.mode("append").partitionBy("week").parquet(path)
    stored = read_summaries(spark, path).join(F.broadcast(new.select("week")), "week", "left_semi")
    merged = (stored.select("viewers", "week").unionByName(new).groupBy("week")
              .agg(F.theta_union_agg("viewers", SKETCH_SIZE_LOG2).alias("viewers")))
    (cut_lineage(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week").parquet(path))


def summarize_stream(source: DataFrame, path: str, checkpoint: str, trigger: str | None = "drain"):
    """Keep the weekly sketches up to date from a stream of viewing records."""
    return run(source.writeStream.foreachBatch(lambda batch, _: add_to_summaries(timed_events(batch), path)),
               checkpoint, trigger)


def weekly_growth(summaries: DataFrame) -> DataFrame:
    """Per week: its viewers, and how many of them are new, were there the week before
    (retained) or only earlier (returned).  Reads one row per week."""
    def count(sketch):
        return F.theta_sketch_estimate(sketch)

    earlier = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    none = summaries.sparkSession.range(1).select(
        F.theta_sketch_agg(F.lit(None).cast("string"), SKETCH_SIZE_LOG2).alias("_none"))
    before = F.theta_union_agg("viewers", SKETCH_SIZE_LOG2).over(earlier)
    last = F.when(F.lag("week").over(Window.orderBy("week")) == F.date_sub("week", 7),
                  F.lag("viewers").over(Window.orderBy("week")))
    weeks = (summaries.select("week", "viewers", before.alias("_before"), last.alias("_last"))
             .crossJoin(F.broadcast(none))
             .withColumns({"_before": F.coalesce("_before", "_none"), "_last": F.coalesce("_last", "_none")}))
    known = F.theta_intersection("viewers", "_before")
    return weeks.select(
        "week", count("viewers").alias("active_viewers"),
        count(F.theta_difference("viewers", "_before")).alias("new_viewers"),
        count(F.theta_intersection("viewers", "_last")).alias("retained_viewers"),
        count(F.theta_difference(known, "_last")).alias("returned_viewers"))


def viewing_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the viewing topic into weekly summaries and report each week's growth from them."""
    use_utc(spark)
    work = scratch_path(spark, "weekly_growth")
    source = stream_table(spark, data_dir, "viewing_records")
    run_until_drained(summarize_stream(source, f"{work}/weeks", f"{work}/checkpoint"))
    return weekly_growth(read_summaries(spark, f"{work}/weeks"))


# Reference SQL (DuckDB), exact.

VIEWING_WEEKLY_GROWTH_SQL = VIEWER_WEEKS_SQL + """
SELECT w.week, count(*) AS active_viewers, count(*) FILTER (w.week = c.cohort_week) AS new_viewers,
       count(p.userid) AS retained_viewers,
       count(*) FILTER (w.week > c.cohort_week AND p.userid IS NULL) AS returned_viewers
FROM w JOIN c USING (userid) LEFT JOIN w p ON p.userid = w.userid AND p.week = w.week - 7
GROUP BY w.week
"""
