"""A table of viewing sessions that follows the event stream.

Each micro-batch is folded to sessions of its own, and these are merged with the
stored ones they touch: a late event can extend a session, join two or start one.
Under the table's folder, every micro-batch has two folders of its own::

    events/load=<id>/...     the events it added, to recognise repeated ones
    sessions/load=<id>/...   the sessions it changed; one without events is gone

A reader takes the newest row of each session.  A micro-batch only reads folders of
earlier ones and overwrites its own, so one that is delivered again after a failure
changes nothing.  Times in the files' statistics let a micro-batch skip what lies
far from its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.dedupe import latest_per_key
from rivulet.operators.distribution import cut_lineage
from rivulet.plans.viewing import SESSION_GAP_SECONDS, VIEWING_SESSIONS_SQL, sessions, timed_events
from rivulet.streaming.runner import run

EVENTS = "partition int, offset bigint, userid string, event_time timestamp, load bigint"
SESSIONS = "userid string, session_start timestamp, session_end timestamp, events bigint, load bigint"
KEY = ["userid", "session_start"]


def _stored(spark: SparkSession, folder: str, schema: str, before: int | None) -> DataFrame:
    """Rows of the micro-batches before ``before`` (None: of all); none if there are no such."""
    if before == 0:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(folder)
    return rows if before is None else rows.where(F.col("load") < before)


def read_sessions(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The sessions as they stand: userid, session_start, session_end, events."""
    rows = _stored(spark, f"{path}/sessions", SESSIONS, before)
    return latest_per_key(rows, KEY, ["load"]).where("events > 0").drop("load")


def merge_sessions(rows: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join sessions of a user that lie no more than the gap apart or overlap.

    Adds ``merged_start``, ``merged_end`` and ``merged_events`` to every row. Sessions from one
    source are more than the gap apart, so a user has a bounded number of them for each day,
    however active, and a plain window is enough.
    """
    order = Window.partitionBy("userid").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(reach) > gap_seconds * 1_000_000
    numbered = (rows.withColumn("_new", F.when(reach.isNull() | apart, 1).otherwise(0))
                .withColumn("_no", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    one = Window.partitionBy("userid", "_no")
    return numbered.withColumns({"merged_start": F.min("session_start").over(one),
                                 "merged_end": F.max("session_end").over(one),
                                 "merged_events": F.sum("events").over(one)}).drop("_new")


def add_events(events: DataFrame, path: str, load: int, gap_seconds: int = SESSION_GAP_SECONDS) -> None:
    """Add events (partition, offset, userid, event_time) to the session table as load ``load``.

    Loads are numbered from 0 in ascending order. Events that this or an earlier load brought
    count once.
    """
    spark = events.sparkSession
    events = cut_lineage(events.distinct())
    ends = events.agg(F.min(F.unix_micros("event_time")), F.max(F.unix_micros("event_time"))).first()
    first, last = (F.timestamp_micros(F.lit(t).cast("long")) for t in ends)
    # Copies of an event have its time, so only events from the same span can be copies.
    seen = _stored(spark, f"{path}/events", EVENTS, load).where(F.col("event_time").between(first, last))
    events.join(seen, ["partition", "offset"], "left_anti").write.mode("overwrite").parquet(f"{path}/events/load={load}")
    added = spark.read.schema(EVENTS).parquet(f"{path}/events/load={load}").drop("load")

    new = sessions(added, gap_seconds).drop("session_no").withColumn("_stored", F.lit(False))
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    # Rows without events stay in reach too: they end where the session that they cancel ended.
    near = _stored(spark, f"{path}/sessions", SESSIONS, load).where(
        (F.col("session_end") >= first - gap) & (F.col("session_start") <= last + gap))
    near = latest_per_key(near, KEY, ["load"]).where("events > 0").drop("load")
    near = near.join(new.select("userid").distinct(), "userid", "left_semi").withColumn("_stored", F.lit(True))
    group = Window.partitionBy("userid", "_no")
    touched = cut_lineage(merge_sessions(new.unionByName(near), gap_seconds)
                          .withColumn("_touched", F.max(~F.col("_stored")).over(group)).where("_touched"))
    merged = touched.select("userid", F.col("merged_start").alias("session_start"),
                            F.col("merged_end").alias("session_end"), F.col("merged_events").alias("events")).distinct()
    gone = touched.where("_stored AND session_start > merged_start").select(
        "userid", "session_start", "session_end", F.lit(0).cast("long").alias("events"))
    merged.unionByName(gone).write.mode("overwrite").parquet(f"{path}/sessions/load={load}")


def follow_sessions(source: DataFrame, path: str, checkpoint: str, trigger: str | None = "drain"):
    """Keep the session table at ``path`` up to date from a stream of viewing records."""
    return run(source.writeStream.foreachBatch(lambda batch, load: add_events(timed_events(batch), path, load)),
               checkpoint, trigger)


# Reference SQL (DuckDB): the sessions computed at once.

LIVE_SESSIONS_SQL = f"SELECT userid, session_start, session_end, events FROM ({VIEWING_SESSIONS_SQL})"
