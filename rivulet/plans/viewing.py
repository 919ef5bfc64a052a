"""Viewing events: impressions, sessions, cohorts and channel statistics.

Messages carry a JSON payload (see :data:`rivulet.schemas.VIEWING`).  Each
message is labelled by watch frequency: under 3 is ``neutral``, 3 to 10 is
``like``, anything else -- null and undecodable payloads too -- is
``favorite``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import classify
from rivulet.functions.json import is_json_object, parse_payload
from rivulet.functions.time import parse_instant
from rivulet.operators.aggregates import count_by, top_k
from rivulet.operators.ordered import neighbors, prefix_sums
from rivulet.plans.common import records
from rivulet.schemas import VIEWING
from rivulet.session import scratch_path, use_utc
from rivulet.sources.topics import stream_table
from rivulet.streaming.runner import run, run_until_drained
from rivulet.streaming.sinks import write_parquet_stream

IMPRESSION_BANDS = [(None, 2, "neutral"), (3, 10, "like")]
IMPRESSION_DEFAULT = "favorite"
OUTPUT_COLUMNS = ["userid", "user_location", "channelid", "genre", "lastactive",
                  "title", "watchfrequency", "impression"]
SESSION_GAP_SECONDS = 30 * 60


def label_impressions(envelopes: DataFrame) -> DataFrame:
    """Decode, parse and label viewing messages; drops ``etags``.  Works on a
    batch or a streaming DataFrame of topic records, one row per record."""
    parsed = parse_payload(envelopes.select(F.col("value").cast("string").alias("value")),
                           VIEWING)
    labelled = parsed.withColumn(
        "impression", classify(F.col("watchfrequency"), IMPRESSION_BANDS, IMPRESSION_DEFAULT))
    return labelled.select(*OUTPUT_COLUMNS)


def impressions_stream(spark: SparkSession, source: DataFrame, out_dir: str,
                       checkpoint: str, trigger: str | None = "drain"):
    """Start the impressions stream from ``source`` into a Parquet folder."""
    return run(write_parquet_stream(label_impressions(source), out_dir), checkpoint, trigger)


def read_impressions(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = label_impressions(spark.createDataFrame([], "value binary")).schema
    return spark.read.schema(schema).parquet(out_dir)


def viewing_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed viewing topic from the earliest record into a Parquet
    folder (checkpointed, drained) and return the folder's contents."""
    use_utc(spark)
    work = scratch_path(spark, "viewing_impressions")
    source = stream_table(spark, data_dir, "viewing_records")
    run_until_drained(impressions_stream(spark, source, f"{work}/out", f"{work}/checkpoint"))
    return read_impressions(spark, f"{work}/out")


def viewing_impression_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewing messages per impression label (every record, copies included)."""
    labelled = label_impressions(records(spark, data_dir, "viewing_records"))
    return count_by(labelled, ["impression"], "records")


def timed_events(recs: DataFrame) -> DataFrame:
    """Viewing records with a userid and an event time that parses, copies included."""
    text = recs.select("partition", "offset", F.col("value").cast("string").alias("value"))
    parsed = parse_payload(text, VIEWING, keep=("partition", "offset"), fields=("userid", "lastactive"))
    return (parsed.select("partition", "offset", "userid",
                          parse_instant(F.col("lastactive")).alias("event_time"))
            .filter(F.col("userid").isNotNull() & F.col("event_time").isNotNull()))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewing records with userid and parsed event time (copies
    parse alike, so they are removed after the parse, over small columns)."""
    return timed_events(records(spark, data_dir, "viewing_records")).distinct()


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per userid: a new session starts after a pause longer than the
    gap.  The previous-event lookup and the running session count share one
    set of range-partitioned chunks, so one very active viewer is spread over
    many tasks."""
    order = ["event_time", "partition", "offset"]
    prev = neighbors(events, ["userid"], order, ["event_time"], back=1, keep_chunks=True)
    gap = F.unix_micros("event_time") - F.unix_micros("_prev1_event_time")
    flagged = prev.withColumn(
        "_new", F.when(F.col("_prev1_event_time").isNull()
                       | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0))
    numbered = prefix_sums(flagged, ["userid"], order, {"session_no": F.col("_new")},
                           chunked=True)
    return (numbered.groupBy("userid", F.col("session_no").cast("int").alias("session_no"))
            .agg(F.min("event_time").alias("session_start"),
                 F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("events")))


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewing sessions per user, split by pauses longer than thirty minutes."""
    return sessions(_events(spark, data_dir))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Active viewers per first-seen ISO week (Monday, UTC) and weeks since.

    Rows are first folded to distinct (userid, week) pairs, so the per-viewer
    step sees at most one row per week however active the viewer is.
    """
    weeks = (events.select("userid", F.to_date(F.date_trunc("week", "event_time")).alias("week"))
             .distinct())
    first = weeks.groupBy("userid").agg(F.min("week").alias("cohort_week"))
    return (weeks.join(first, "userid")
            .groupBy("cohort_week",
                     (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
            .agg(F.count(F.lit(1)).alias("active_viewers")))


def viewing_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active viewers per first-seen week and weeks since first seen."""
    return weekly_retention(_events(spark, data_dir))


def viewing_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative standard deviation) of distinct
    viewers per channel; the sketch merges map-side, so hot channels are cheap."""
    labelled = label_impressions(records(spark, data_dir, "viewing_records"))
    return (labelled.filter(F.col("channelid").isNotNull() & F.col("userid").isNotNull())
            .groupBy("channelid")
            .agg(F.approx_count_distinct("userid", rsd=0.01).alias("approx_viewers")))


def viewing_genre_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct viewers per genre and location, as sent."""
    recs = records(spark, data_dir, "viewing_records").select(
        "partition", "offset", F.col("value").cast("string").alias("value"))
    objs = recs.filter(is_json_object(F.col("value")))
    parsed = parse_payload(objs, VIEWING, keep=("partition", "offset"),
                           fields=("genre", "user_location", "userid")).distinct()
    return (parsed.groupBy("genre", "user_location")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("userid").alias("viewers")))


def viewing_top_channels(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The five channels with the most distinct viewing events."""
    recs = records(spark, data_dir, "viewing_records").select(
        "partition", "offset", F.col("value").cast("string").alias("value"))
    parsed = (parse_payload(recs, VIEWING, keep=("partition", "offset"), fields=("channelid",))
              .filter(F.col("channelid").isNotNull()).distinct())
    counts = count_by(parsed, ["channelid"], "events")
    return top_k(counts, [F.col("events").desc(), F.col("channelid").asc()], n).select(
        F.col("position").cast("int"), "channelid", "events")


# Reference SQL (DuckDB).  A payload field is read only when its JSON type
# fits the declared one, as the Spark parser does.

_VIEWING_FIELDS = """
  json_extract_string(o, '$.userid') AS userid,
  json_extract_string(o, '$.user_location') AS user_location,
  CASE WHEN json_type(o, '$.channelid') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(o, '$.channelid') AS INTEGER) END AS channelid,
  json_extract_string(o, '$.genre') AS genre,
  json_extract_string(o, '$.lastactive') AS lastactive,
  json_extract_string(o, '$.title') AS title,
  CASE WHEN json_type(o, '$.watchfrequency') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(o, '$.watchfrequency') AS INTEGER) END AS watchfrequency
"""

_VIEWING_ALL = """
WITH r AS (SELECT "partition", "offset", decode(value) AS v FROM viewing_records),
o AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r),
f AS (SELECT "partition", "offset", o, """ + _VIEWING_FIELDS + """ FROM o)
"""

_VIEWING_DISTINCT = """
WITH r AS (SELECT DISTINCT "partition", "offset", decode(value) AS v FROM viewing_records),
o AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r),
f AS (SELECT "partition", "offset", o, """ + _VIEWING_FIELDS + """ FROM o)
"""

_IMPRESSION = """CASE WHEN watchfrequency < 3 THEN 'neutral'
     WHEN watchfrequency BETWEEN 3 AND 10 THEN 'like' ELSE 'favorite' END"""

VIEWING_IMPRESSIONS_SQL = _VIEWING_ALL + """
SELECT userid, user_location, channelid, genre, lastactive, title, watchfrequency,
       """ + _IMPRESSION + """ AS impression
FROM f
"""

VIEWING_IMPRESSION_COUNTS_SQL = _VIEWING_ALL + """
SELECT """ + _IMPRESSION + """ AS impression, count(*) AS records FROM f GROUP BY 1
"""

VIEWING_GENRE_LOCATION_COUNTS_SQL = _VIEWING_DISTINCT + """
SELECT genre, user_location, count(*) AS events, count(DISTINCT userid) AS viewers
FROM f WHERE o IS NOT NULL GROUP BY genre, user_location
"""

VIEWING_TOP_CHANNELS_SQL = _VIEWING_DISTINCT + """,
c AS (SELECT channelid, count(*) AS events FROM f WHERE channelid IS NOT NULL GROUP BY channelid)
SELECT CAST(row_number() OVER (ORDER BY events DESC, channelid) AS INTEGER) AS position,
       channelid, events
FROM c ORDER BY events DESC, channelid LIMIT 5
"""

VIEWING_DISTINCT_USERS_EXACT_SQL = _VIEWING_ALL + """
SELECT channelid, count(DISTINCT userid) AS approx_viewers
FROM f WHERE channelid IS NOT NULL AND userid IS NOT NULL GROUP BY channelid
"""

_VIEWING_EVENTS = _VIEWING_DISTINCT + """,
e AS (SELECT "partition", "offset", userid,
             CAST(TRY_CAST(lastactive AS TIMESTAMPTZ) AS TIMESTAMP) AS t
      FROM f WHERE userid IS NOT NULL AND TRY_CAST(lastactive AS TIMESTAMPTZ) IS NOT NULL)
"""

VIEWING_SESSIONS_SQL = _VIEWING_EVENTS + """,
g AS (SELECT *, lag(t) OVER (PARTITION BY userid ORDER BY t, "partition", "offset") AS prev FROM e),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY userid ORDER BY t, "partition", "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM g)
SELECT userid, CAST(s AS INTEGER) AS session_no, min(t) AS session_start, max(t) AS session_end,
       count(*) AS events
FROM n GROUP BY userid, s
"""

VIEWER_WEEKS_SQL = _VIEWING_EVENTS + """,
w AS (SELECT DISTINCT userid, CAST(date_trunc('week', t) AS DATE) AS week FROM e),
c AS (SELECT userid, min(week) AS cohort_week FROM w GROUP BY userid)
"""

VIEWING_RETENTION_COHORTS_SQL = VIEWER_WEEKS_SQL + """
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since,
       count(*) AS active_viewers
FROM w JOIN c USING (userid) GROUP BY 1, 2
"""
