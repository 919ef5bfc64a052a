"""Reports in stages: a rerun after a failure starts from what was saved."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.numbers import numeric_value
from rivulet.plans.telemetry import (_NUMERIC, _SAMPLES, SPEED_SIGNAL, distinct_telemetry, vehicles)
from rivulet.session import scratch_path

CHARGE_SIGNAL = "Vehicle.Powertrain.TractionBattery.StateOfCharge.Current"


def saved_stage(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The rows saved at ``path``; ``build`` makes them if no earlier run finished that.

    A mark beside the rows says that they are whole, so what a failed run left behind is made anew.
    """
    try:
        done = spark.read.schema("id long").parquet(f"{path}/done").count() == 1
    except AnalysisException:
        done = False
    if not done:
        build().write.mode("overwrite").parquet(f"{path}/rows")
        spark.range(0, 1, 1, 1).write.mode("overwrite").parquet(f"{path}/done")
    return spark.read.parquet(f"{path}/rows")


def vehicle_days(telemetry: DataFrame) -> DataFrame:
    """Distinct telemetry records cut down to what the daily report needs: vehicle, day, numeric
    speeds, and the newest numeric battery charge (``time``, ``pos``, ``value``)."""
    def number(sample: Column) -> Column:
        return numeric_value(sample["value"], sample["dataType"])

    speeds = F.filter(F.transform(F.col("signals")[SPEED_SIGNAL], number), lambda v: v.isNotNull())
    charges = F.transform(F.col("signals")[CHARGE_SIGNAL], lambda s, k: F.struct(
        s["time"].alias("time"), k.alias("pos"), number(s).alias("value")))
    charge = F.array_max(F.filter(charges, lambda c: c["time"].isNotNull() & c["value"].isNotNull()))
    return (telemetry.where("VID is not null and collection_time is not null")
            .select(F.col("VID").alias("vid"), F.to_date("collection_time").alias("day"), "partition", "offset",
                    speeds.alias("speeds"), charge.alias("charge")))


def daily_report(days: DataFrame, registry: DataFrame) -> DataFrame:
    """Activity, speed and last charge for each vehicle and day, with registry data. Records are
    added up before the join, so a busy vehicle costs no more than others."""
    total = F.aggregate("speeds", F.lit(0.0), lambda a, v: a + v)
    newest = F.when(F.col("charge").isNotNull(), F.struct("charge.time", "offset", "partition", "charge.pos"))
    report = days.groupBy("vid", "day").agg(
        F.count(F.lit(1)).alias("records"), F.try_divide(F.sum(total), F.sum(F.size("speeds"))).alias("avg_speed"),
        F.max(F.array_max("speeds")).alias("max_speed"), F.max_by("charge.value", newest).alias("last_charge"))
    known = registry.select(F.col("virtual_id").alias("vid"), "tenant_id", "model", "fleet")
    return report.join(known, "vid", "left").select(
        "vid", "day", "tenant_id", "model", "fleet", "records", "avg_speed", "max_speed", "last_charge")


def write_daily_report(spark: SparkSession, telemetry: Callable[[], DataFrame], registry: DataFrame, work: str,
                       path: str) -> DataFrame:
    """Save the parsed records under ``work``, then write the report to ``path`` and read it back.
    A rerun with the same ``work`` doesn't read the telemetry again."""
    days = saved_stage(spark, f"{work}/vehicle_days", lambda: vehicle_days(telemetry()))
    daily_report(days, registry).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def vehicle_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity, speed and battery charge of every vehicle with its registry data."""
    work = scratch_path(spark, "vehicle_report")
    telemetry = lambda: distinct_telemetry(spark, data_dir, fields=("signals", "collectionEventTime"))
    return write_daily_report(spark, telemetry, vehicles(spark, data_dir), work, f"{work}/report")


# Reference SQL (DuckDB) over telemetry_records and vehicles.

VEHICLE_DAILY_REPORT_SQL = _SAMPLES + f""",
days AS (SELECT DISTINCT "partition", "offset", vid, CAST(collection_time AS DATE) AS day FROM t
         WHERE vid IS NOT NULL AND collection_time IS NOT NULL),
numbers AS (SELECT s.*, days.day, {_NUMERIC} AS num FROM s JOIN days USING ("partition", "offset")),
speeds AS (SELECT vid, day, avg(num) AS avg_speed, max(num) AS max_speed FROM numbers
           WHERE signal = '{SPEED_SIGNAL}' GROUP BY ALL),
charges AS (SELECT vid, day, num AS last_charge FROM numbers
            WHERE signal = '{CHARGE_SIGNAL}' AND num IS NOT NULL AND sample_time IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY vid, day
                                       ORDER BY sample_time DESC, "offset" DESC, "partition" DESC, pos DESC) = 1),
counts AS (SELECT vid, day, count(*) AS records FROM days GROUP BY ALL)
SELECT vid, day, tenant_id, model, fleet, records, avg_speed, max_speed, last_charge
FROM counts LEFT JOIN speeds USING (vid, day) LEFT JOIN charges USING (vid, day)
LEFT JOIN vehicles ON virtual_id = vid
"""
