"""Loading several topics into tables of their own, with an account of every record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.json import is_json_object
from rivulet.plans.common import records
from rivulet.schemas import ENVELOPE
from rivulet.session import scratch_path

TOPIC_TABLES = ("telemetry_records", "viewing_records", "sensor_records", "person_records")


def load_topic(recs: DataFrame, path: str) -> tuple[int, int, int]:
    """Write each record of a topic once and return how many were received, were
    distinct and were malformed (no JSON object).

    Malformed records go to the folder ``quarantined=true`` beside the others.
    The counts come from the tasks that write, which Spark counts once however
    often a task is repeated, so the source isn't read again for them.
    """
    bad = ~F.coalesce(is_json_object(F.col("value").cast("string")), F.lit(False))
    once = recs.groupBy(*recs.columns).agg(F.count(F.lit(1)).alias("_deliveries")).withColumn("quarantined", bad)
    seen = Observation()
    counts = [F.coalesce(F.sum("_deliveries"), F.lit(0)).alias("received"), F.count(F.lit(1)).alias("records"),
              F.count_if("quarantined").alias("malformed")]
    (once.observe(seen, *counts).drop("_deliveries").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("quarantined").parquet(path))
    found = seen.get
    return tuple(int(found.get(name) or 0) for name in ("received", "records", "malformed"))


def loaded_topic(spark: SparkSession, path: str, quarantined: bool = False) -> DataFrame:
    """The records of a loaded topic, or those in its quarantine."""
    rows = spark.read.schema(f"{ENVELOPE.toDDL()}, quarantined boolean").parquet(path)
    return rows.where(F.col("quarantined") == quarantined).drop("quarantined")


def load_topics(spark: SparkSession, data_dir: str, folder: str, tables: Sequence[str] = TOPIC_TABLES) -> DataFrame:
    """Load each of ``tables`` into ``folder`` and return the account: ``source``,
    ``received``, ``redelivered``, ``malformed`` and ``loaded``, the rows that its
    table holds. A second run replaces the tables by the same rows."""
    account = []
    for name in tables:
        received, distinct, malformed = load_topic(records(spark, data_dir, name), f"{folder}/{name}")
        account.append((name, received, received - distinct, malformed, distinct - malformed))
    return spark.createDataFrame(account, "source string, received long, redelivered long, malformed long, loaded long")


def topic_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four topics in one run and account for every record received."""
    return load_topics(spark, data_dir, scratch_path(spark, "topic_tables"))


# Reference SQL (DuckDB) over the four topic tables.

TOPIC_LOAD_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS source, (SELECT count(*) FROM {name}) AS received,
       (SELECT count(*) FROM {name}) - count(*) AS redelivered,
       count(*) FILTER (WHERE NOT good) AS malformed, count(*) FILTER (WHERE good) AS loaded
FROM (SELECT CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS good
      FROM (SELECT decode(any_value(value)) AS v FROM {name} GROUP BY topic, "partition", "offset"))""" for name in TOPIC_TABLES)
