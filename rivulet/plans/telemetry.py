"""Vehicle telemetry: nested signal samples, registry joins and topic health.

A telemetry message carries ``dimensions`` (``TestVehicle.virtualId``,
``TestVehicle.tenantId``) and ``signals``, a map from a dotted signal name to
an array of samples ``{value, time, dataType}``.  ``VID`` is the virtual id
from the dimensions, compared exactly.  One vehicle may send a large share of
all records; every step here is either a map-side-combining aggregate, a
size-checked broadcast join or a salted join, so that vehicle never lands in
one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import promote, sanitize_names, tag
from rivulet.functions.json import parse_payload
from rivulet.functions.numbers import numeric_value
from rivulet.functions.time import add_time_parts, from_epoch_millis
from rivulet.operators.aggregates import key_skew
from rivulet.operators.joins import bounded_broadcast, salted_join
from rivulet.operators.ordered import carry_maps_forward
from rivulet.operators.upsert import KeyedTable
from rivulet.plans.common import distinct_payloads, records
from rivulet.schemas import TELEMETRY
from rivulet.session import scratch_path, use_utc
from rivulet.sinks.tables import ensure_database, ensure_table, write_sized
from rivulet.sources.tables import read_table
from rivulet.sources.topics import stream_table
from rivulet.streaming.runner import run, run_until_drained

VID_KEY = "TestVehicle.virtualId"
TENANT_KEY = "TestVehicle.tenantId"
SPEED_SIGNAL = "Vehicle.Speed"


ALL_FIELDS = tuple(TELEMETRY.fieldNames())
IDS = ("dimensions",)


def parse_telemetry(recs: DataFrame, keep=("partition", "offset"),
                    fields=ALL_FIELDS) -> DataFrame:
    """Payload ``fields`` plus ``VID``, ``tenantID`` (from ``dimensions``) and
    ``collection_time`` (when ``collectionEventTime`` is parsed)."""
    fields = tuple(dict.fromkeys((*fields, "dimensions")))
    parsed = parse_payload(recs, TELEMETRY, keep=keep, fields=fields)
    extra = {"VID": F.col("dimensions").getItem(VID_KEY),
             "tenantID": F.col("dimensions").getItem(TENANT_KEY)}
    if "collectionEventTime" in fields:
        extra["collection_time"] = from_epoch_millis(F.col("collectionEventTime"))
    return parsed.withColumns(extra)


def distinct_telemetry(spark: SparkSession, data_dir: str, *extra: str,
                       fields=ALL_FIELDS) -> DataFrame:
    """One row per telemetry record with the parsed ``fields``.

    Copies parse to identical rows, so jobs that read only scalar fields parse
    first and remove copies over those few columns: the shuffle carries ids,
    names and times instead of whole payloads.  Maps cannot be grouped, so
    jobs that read ``signals`` remove copies on the raw payload first.
    """
    recs = records(spark, data_dir, "telemetry_records")
    keep = ("partition", "offset", *extra)
    if "signals" in fields:
        return parse_telemetry(distinct_payloads(recs, *extra), keep=keep, fields=fields)
    text = recs.select(*keep, F.col("value").cast("string").alias("value"))
    return parse_telemetry(text, keep=keep, fields=fields).drop("dimensions").distinct()


def vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle registry table."""
    return read_table(spark, data_dir, "vehicles")


def signal_samples(parsed: DataFrame) -> DataFrame:
    """One row per (record, signal, sample position)."""
    by_signal = parsed.select("partition", "offset", F.col("VID").alias("vid"),
                              F.explode("signals").alias("signal", "_samples"))
    return by_signal.select("partition", "offset", "vid", "signal",
                            F.posexplode("_samples").alias("pos", "_s")).select(
        "partition", "offset", "vid", "signal", F.col("pos").cast("int"),
        F.col("_s.value").alias("value"),
        from_epoch_millis(F.col("_s.time")).alias("sample_time"),
        F.col("_s.dataType").alias("data_type"))


def telemetry_signal_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per signal sample of every distinct telemetry record."""
    return signal_samples(distinct_telemetry(spark, data_dir, fields=("signals",)))


def _located_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    s = signal_samples(distinct_telemetry(spark, data_dir, fields=("signals",)))
    return s.filter(F.col("vid").isNotNull() & F.col("sample_time").isNotNull())


def latest_signal_values(samples: DataFrame) -> DataFrame:
    """Newest sample per (vid, signal); ties to greater offset, partition, pos."""
    order = F.struct("sample_time", "offset", "partition", "pos")
    best = F.max_by(F.struct("sample_time", "value", "data_type"), order).alias("_b")
    return samples.groupBy("vid", "signal").agg(best).select("vid", "signal", "_b.*")


def telemetry_latest_signal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest sample of every signal of every vehicle."""
    return latest_signal_values(_located_samples(spark, data_dir))


def state_timeline(samples: DataFrame) -> DataFrame:
    """Per vehicle and minute with a sample: ``samples`` and ``state``, the latest value of every
    signal up to the end of that minute, ties as in :func:`latest_signal_values`.

    Samples are folded to one value per vehicle, minute and signal before anything is ordered, and
    a vehicle that sends a large share of all samples is spread over many tasks.
    """
    order = F.struct("sample_time", "offset", "partition", "pos")
    latest = (samples.groupBy("vid", F.date_trunc("minute", "sample_time").alias("minute"), "signal")
              .agg(F.count(F.lit(1)).alias("n"), F.max_by(F.struct("value"), order).alias("_b")))
    minutes = latest.groupBy("vid", "minute").agg(
        F.sum("n").alias("samples"), F.map_from_entries(F.collect_list(F.struct("signal", "_b.value"))).alias("set"))
    return carry_maps_forward(minutes, ["vid"], "minute", "set", "state").select("vid", "minute", "samples", "state")


def vehicle_state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle's full state, minute by minute, from its sparse signal samples."""
    return state_timeline(_located_samples(spark, data_dir))


def signal_hourly_stats(samples: DataFrame) -> DataFrame:
    num = numeric_value(F.col("value"), F.col("data_type"))
    return (samples.withColumn("_num", num)
            .groupBy("vid", "signal", F.date_trunc("hour", "sample_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.count("_num").alias("numeric_samples"),
                 F.avg("_num").alias("avg_value"),
                 F.min("_num").alias("min_value"),
                 F.max("_num").alias("max_value")))


def telemetry_signal_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, signal and UTC hour: sample counts and numeric mean, min and max."""
    return signal_hourly_stats(_located_samples(spark, data_dir))


def speed_percentiles(samples: DataFrame, signal: str = SPEED_SIGNAL,
                      accuracy: int = 1000) -> DataFrame:
    """Per vehicle: sample count and approximate median and 95th percentile.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error at
    most 1/accuracy of the count) and returns actual sample values.
    """
    num = numeric_value(F.col("value"), F.col("data_type"))
    speeds = (samples.filter(F.col("signal") == signal).withColumn("_num", num)
              .filter(F.col("_num").isNotNull()))
    pct = F.percentile_approx("_num", [0.5, 0.95], accuracy)
    return (speeds.groupBy("vid").agg(F.count(F.lit(1)).alias("samples"), pct.alias("_p"))
            .select("vid", "samples", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95")))


def telemetry_speed_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: speed sample count and approximate median and 95th percentile."""
    return speed_percentiles(_located_samples(spark, data_dir))


def telemetry_key_skew(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten heaviest message keys with their share of all rows."""
    recs = records(spark, data_dir, "telemetry_records")
    return key_skew(recs, F.col("key").cast("string"), top).select(
        F.col("position").cast("int"), "key", "rows", "share")


def partition_offsets(recs: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, redelivered copies
    and broker time span."""
    return (recs.groupBy("partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.countDistinct("offset").alias("records"),
                 F.count(F.lit(1)).alias("_rows"),
                 F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
            .select("partition", "min_offset", "max_offset", "records",
                    (F.col("_rows") - F.col("records")).alias("redelivered"),
                    "first_time", "last_time"))


def telemetry_partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, records, redelivered copies, broker time span."""
    return partition_offsets(records(spark, data_dir, "telemetry_records"))


def redelivery_dedupe(recs: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), key and value as text.  Copies
    are identical rows, so this is a hash-aggregate ``distinct``."""
    return (recs.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                        F.col("value").cast("string").alias("value"), "timestamp")
            .distinct())


def telemetry_redelivery_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each telemetry record once, key and value as text."""
    return redelivery_dedupe(records(spark, data_dir, "telemetry_records"))


def late_arrivals(parsed: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    micros = F.unix_micros("timestamp") - F.unix_micros("collection_time")
    return (parsed.filter(F.col("collection_time").isNotNull())
            .select("partition", "offset", F.col("VID").alias("vid"), "collection_time",
                    F.col("timestamp").alias("broker_time"),
                    (micros / F.lit(1_000_000.0)).alias("lateness_seconds"))
            .filter(F.col("lateness_seconds") > threshold_seconds))


def telemetry_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that reached the broker more than an hour after collection."""
    return late_arrivals(distinct_telemetry(spark, data_dir, "timestamp",
                                            fields=("collectionEventTime",)))


def vehicle_lookup(spark: SparkSession, data_dir: str, fleet: str = "city-core") -> DataFrame:
    """Telemetry of active vehicles of one fleet.

    The filtered registry is broadcast after a size check, so the join does
    not shuffle the telemetry; copies are removed after the join, when only
    the matching records are left to shuffle.
    """
    recs = records(spark, data_dir, "telemetry_records").select(
        "partition", "offset", F.col("value").cast("string").alias("value"))
    parsed = parse_telemetry(recs, fields=("campaignName", "collectionEventTime"))
    dim = (vehicles(spark, data_dir)
           .filter((F.col("fleet") == fleet) & ~F.col("decommissioned"))
           .select("virtual_id", "tenant_id", "model", "fleet"))
    joined = parsed.join(bounded_broadcast(dim), F.col("VID") == F.col("virtual_id"), "inner")
    return (joined.select("partition", "offset", F.col("VID").alias("vid"),
                          F.col("campaignName").alias("campaign_name"), "collection_time",
                          "tenant_id", "model", "fleet")
            .distinct())


def telemetry_vehicle_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of active city-core vehicles joined to their registry entries."""
    return vehicle_lookup(spark, data_dir)


def campaign_counts(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Records per (registered vehicle, campaign name exactly as sent).

    Counted before the join (partial aggregation collapses the hot vehicle in
    each map task); only the count table meets the registry.
    """
    counts = (parsed.filter(F.col("VID").isNotNull())
              .groupBy(F.col("VID").alias("virtual_id"), F.col("campaignName").alias("campaign_name"))
              .agg(F.count(F.lit(1)).alias("records")))
    ids = registry.select("virtual_id")
    return counts.join(bounded_broadcast(ids), "virtual_id", "left_semi")


def telemetry_campaign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per registered vehicle and campaign name."""
    return campaign_counts(distinct_telemetry(spark, data_dir, fields=("campaignName",)),
                           vehicles(spark, data_dir))


def salted_vehicle_join(parsed: DataFrame, registry: DataFrame, salts: int = 32) -> DataFrame:
    """Inner join of records to the registry with hot vehicles spread over
    ``salts`` tasks (equal to the plain join)."""
    dim = registry.select("virtual_id", "tenant_id", "model", "model_year")
    left = parsed.select("partition", "offset", F.col("VID").alias("vid"))
    joined = salted_join(left, dim, "vid", "virtual_id", spread_by=["partition", "offset"],
                         salts=salts)
    return joined.select("partition", "offset", "vid", "tenant_id", "model", "model_year")


def telemetry_salted_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records joined to their vehicles with hot vehicles spread over many tasks."""
    return salted_vehicle_join(distinct_telemetry(spark, data_dir, fields=IDS),
                               vehicles(spark, data_dir))


def denormalized(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    dim = registry.select("virtual_id", "vehicle_name", "model", "fleet", "model_year",
                          F.col("tenant_id").alias("registry_tenant_id"))
    joined = parsed.join(bounded_broadcast(dim), F.col("VID") == F.col("virtual_id"), "left")
    return joined.select("partition", "offset", F.col("VID").alias("vid"),
                         F.col("campaignName").alias("campaign_name"),
                         F.col("eventId").alias("event_id"), "collection_time",
                         F.col("tenantID").alias("tenant_id"), "vehicle_name", "model",
                         "fleet", "model_year", "registry_tenant_id")


def telemetry_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record with its registry columns (null when unmatched)."""
    return denormalized(distinct_telemetry(
        spark, data_dir, fields=("campaignName", "eventId", "collectionEventTime")),
        vehicles(spark, data_dir))


def tenant_check(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    dim = registry.select("virtual_id", F.col("tenant_id").alias("registry_tenant"))
    joined = (parsed.filter(F.col("VID").isNotNull())
              .join(bounded_broadcast(dim), F.col("VID") == F.col("virtual_id"), "left"))
    problem = (F.when(F.col("virtual_id").isNull(), "unregistered")
               .when(F.col("tenantID").isNull(), "missing_tenant")
               .when(F.col("tenantID") != F.col("registry_tenant"), "tenant_mismatch"))
    return (joined.select("partition", "offset", F.col("VID").alias("vid"),
                          F.col("tenantID").alias("payload_tenant"), "registry_tenant",
                          problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def telemetry_tenant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose vehicle is unregistered, whose tenant is missing or disagrees."""
    return tenant_check(distinct_telemetry(spark, data_dir, fields=IDS), vehicles(spark, data_dir))


def silent_vehicles(recs: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows whose virtual id appears in no record.  Copies need no
    removal for an existence test; the distinct ids fold map-side."""
    parsed = parse_telemetry(recs.select("partition", "offset",
                                         F.col("value").cast("string").alias("value")),
                             fields=IDS)
    seen = parsed.select(F.col("VID").alias("virtual_id")).filter(
        F.col("virtual_id").isNotNull()).distinct()
    return registry.join(seen, "virtual_id", "left_anti")


def vehicles_without_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered vehicles that sent no telemetry."""
    return silent_vehicles(records(spark, data_dir, "telemetry_records"), vehicles(spark, data_dir))


# ------------------------------------------------- keyed telemetry table

TELEMETRY_TOPIC = "vehicle-telemetry"
UPSERT_KEYS = ["VID", "partition", "offset"]
# Table layout: topic and UTC day.  Hour and vehicle levels are available
# (pass them to telemetry_table) but multiply partitions to about one file per
# record; day-level partitions keep files large and the upsert's rewrite set small.
UPSERT_PARTITIONS = ["kafka_topic", "year", "month", "day"]
UPSERT_COLUMNS = ["campaignName", "vehicleName", "eventId", "collectionEventTime", "dimensions",
                  "signals", "timestamp", "key", "topic", "partition", "offset", "year", "month",
                  "day", "hour", "collectionEventTime_ts", "kafka_topic", "VID", "tenantID"]
TELEMETRY_DATABASE = "vehicle_telemetry"


def telemetry_rows(envelopes: DataFrame, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """The keyed table's rows from topic records (batch or stream): payload
    fields, record metadata, UTC time parts of the exact collection instant,
    the source topic tag and the identifiers promoted from ``dimensions``.
    Dots in top-level names become underscores; rows without VID are dropped."""
    decoded = envelopes.select(F.col("key").cast("string").alias("key"),
                               F.col("value").cast("string").alias("value"),
                               "topic", "partition", "offset", "timestamp")
    parsed = parse_payload(decoded, TELEMETRY,
                           keep=("timestamp", "key", "topic", "partition", "offset"))
    rows = parsed.withColumn("collectionEventTime_ts", from_epoch_millis(F.col("collectionEventTime")))
    rows = add_time_parts(rows, "collectionEventTime_ts")
    rows = tag(rows, kafka_topic=topic)
    rows = promote(rows, {"VID": ("dimensions", VID_KEY), "tenantID": ("dimensions", TENANT_KEY)})
    return sanitize_names(rows).filter(F.col("VID").isNotNull()).select(*UPSERT_COLUMNS)


def telemetry_table(spark: SparkSession, path: str, partition_by=UPSERT_PARTITIONS,
                    catalog_table: str | None = None):
    """Keyed on (VID, partition, offset), newest collection instant wins."""
    schema = telemetry_rows(spark.createDataFrame([], "key binary, value binary, topic string, "
                                                  "partition int, offset bigint, "
                                                  "timestamp timestamp")).schema
    return KeyedTable(spark, path, schema, keys=UPSERT_KEYS,
                      order_by=F.col("collectionEventTime_ts"), partition_by=partition_by,
                      reject_null_order=False, catalog_table=catalog_table, mostly_new=True)


def upsert_batches(table):
    """foreachBatch function: upsert each micro-batch as one commit (the batch
    id); a catalog-registered table also registers the partitions written."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)
    return apply


def register_telemetry_table(spark: SparkSession, table, database: str = TELEMETRY_DATABASE,
                             name: str | None = None, location: str | None = None) -> str:
    """Create the database (if missing) and an external table over the
    table's data folder, partitioned like it; the keyed table then reads and
    registers partitions through it."""


    ensure_database(spark, database, location)
    full = f"{database}.{name or 'telemetry_' + uuid.uuid4().hex[:10]}"
    fields = [f for f in table.schema.fields if f.name not in table.partition_by]
    parts = [f for f in table.schema.fields if f.name in table.partition_by]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields + parts)
    ensure_table(spark, full, ddl, [f"`{p}`" for p in table.partition_by], table.data_path)
    table.catalog_table = full
    return full


def upsert_telemetry_stream(spark: SparkSession, source: DataFrame, table, checkpoint: str,
                            trigger: str | None = "drain"):
    """Upsert a stream of telemetry records, one commit per micro-batch."""
    writer = telemetry_rows(source).writeStream.foreachBatch(upsert_batches(table))
    return run(writer, checkpoint, trigger)


def vehicle_telemetry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the landed telemetry topic into the keyed table and read it back
    through the catalog."""
    use_utc(spark)
    work = scratch_path(spark, "vehicle_telemetry")
    table = telemetry_table(spark, f"{work}/table")
    name = register_telemetry_table(spark, table, location=f"{work}/db")
    source = stream_table(spark, data_dir, "telemetry_records")
    run_until_drained(upsert_telemetry_stream(spark, source, table, f"{work}/checkpoint"))
    return spark.table(name).select(*UPSERT_COLUMNS)


def sized_files(recs: DataFrame, path: str, target_bytes: int = 128 * 1024 * 1024) -> None:
    write_sized(redelivery_free_text(recs), path, target_bytes)


def redelivery_free_text(recs: DataFrame) -> DataFrame:
    """Records with key and value decoded as text (every row kept)."""
    return recs.select(F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"),
                       "topic", "partition", "offset", "timestamp")


def telemetry_sized_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records written as files near 128 MiB and read back."""
    path = scratch_path(spark, "telemetry_files")
    recs = records(spark, data_dir, "telemetry_records")
    sized_files(recs, path)
    return spark.read.schema(redelivery_free_text(recs).schema).parquet(path)


# Reference SQL (DuckDB) over telemetry_records and vehicles.

_TELEMETRY_DISTINCT = """
WITH r AS (SELECT DISTINCT "partition", "offset", timestamp, decode(value) AS v
           FROM telemetry_records),
o AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r),
t AS (SELECT "partition", "offset", timestamp, o,
             json_extract_string(o, '$.dimensions."TestVehicle.virtualId"') AS vid,
             json_extract_string(o, '$.dimensions."TestVehicle.tenantId"') AS tenant,
             json_extract_string(o, '$.campaignName') AS campaign_name,
             json_extract_string(o, '$.eventId') AS event_id,
             CASE WHEN json_type(o, '$.collectionEventTime') IN ('BIGINT', 'UBIGINT')
                  THEN epoch_ms(CAST(json_extract_string(o, '$.collectionEventTime') AS BIGINT))
             END AS collection_time
      FROM o)
"""

TELEMETRY_KEY_SKEW_SQL = """
WITH k AS (SELECT decode(key) AS key, count(*) AS rows FROM telemetry_records
           WHERE key IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS total FROM telemetry_records)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, key) AS INTEGER) AS position, key, rows,
       rows / total AS share
FROM k, n ORDER BY rows DESC, key LIMIT 10
"""

TELEMETRY_PARTITION_OFFSETS_SQL = """
SELECT "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS redelivered,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM telemetry_records GROUP BY "partition"
"""

TELEMETRY_REDELIVERY_DEDUPE_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, timestamp
FROM telemetry_records
"""

TELEMETRY_REPLAY_RANGE_SQL = """
SELECT DISTINCT "partition", "offset", decode(key) AS key, decode(value) AS value, timestamp
FROM telemetry_records
"""

TELEMETRY_SIZED_FILES_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", timestamp
FROM telemetry_records
"""

TELEMETRY_LATE_ARRIVALS_SQL = _TELEMETRY_DISTINCT + """
SELECT "partition", "offset", vid, collection_time, CAST(timestamp AS TIMESTAMP) AS broker_time,
       (epoch_us(timestamp) - epoch_us(collection_time)) / 1000000.0 AS lateness_seconds
FROM t WHERE collection_time IS NOT NULL
  AND (epoch_us(timestamp) - epoch_us(collection_time)) / 1000000.0 > 3600
"""

TELEMETRY_VEHICLE_LOOKUP_SQL = _TELEMETRY_DISTINCT + """
SELECT "partition", "offset", vid, campaign_name, collection_time, v.tenant_id, v.model, v.fleet
FROM t JOIN vehicles v ON v.virtual_id = t.vid
WHERE v.fleet = 'city-core' AND NOT v.decommissioned
"""

TELEMETRY_CAMPAIGN_COUNTS_SQL = _TELEMETRY_DISTINCT + """
SELECT v.virtual_id, campaign_name, count(*) AS records
FROM t JOIN vehicles v ON v.virtual_id = t.vid GROUP BY 1, 2
"""

TELEMETRY_SALTED_JOIN_SQL = _TELEMETRY_DISTINCT + """
SELECT "partition", "offset", vid, v.tenant_id, v.model, v.model_year
FROM t JOIN vehicles v ON v.virtual_id = t.vid
"""

TELEMETRY_DENORMALIZED_SQL = _TELEMETRY_DISTINCT + """
SELECT "partition", "offset", vid, campaign_name, event_id, collection_time, tenant AS tenant_id,
       v.vehicle_name, v.model, v.fleet, v.model_year, v.tenant_id AS registry_tenant_id
FROM t LEFT JOIN vehicles v ON v.virtual_id = t.vid
"""

TELEMETRY_TENANT_CHECK_SQL = _TELEMETRY_DISTINCT + """,
j AS (SELECT "partition", "offset", vid, tenant AS payload_tenant, v.tenant_id AS registry_tenant,
             CASE WHEN v.virtual_id IS NULL THEN 'unregistered'
                  WHEN tenant IS NULL THEN 'missing_tenant'
                  WHEN tenant <> v.tenant_id THEN 'tenant_mismatch' END AS problem
      FROM t LEFT JOIN vehicles v ON v.virtual_id = t.vid WHERE vid IS NOT NULL)
SELECT * FROM j WHERE problem IS NOT NULL
"""

VEHICLES_WITHOUT_TELEMETRY_SQL = _TELEMETRY_DISTINCT + """
SELECT * FROM vehicles WHERE virtual_id NOT IN (SELECT vid FROM t WHERE vid IS NOT NULL)
"""

_SAMPLES = _TELEMETRY_DISTINCT + """,
k AS (SELECT "partition", "offset", vid, o, unnest(json_keys(o, '$.signals')) AS signal
      FROM t WHERE json_type(o, '$.signals') = 'OBJECT'),
a AS (SELECT "partition", "offset", vid, signal,
             json_extract(o, '$.signals."' || signal || '"') AS arr FROM k),
e AS (SELECT "partition", "offset", vid, signal, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS pos, arr
      FROM a WHERE json_type(arr) = 'ARRAY'),
s AS (SELECT "partition", "offset", vid, signal, CAST(pos AS INTEGER) AS pos,
             json_extract_string(arr, '$[' || pos || '].value') AS value,
             CASE WHEN json_type(arr, '$[' || pos || '].time') IN ('BIGINT', 'UBIGINT')
                  THEN epoch_ms(CAST(json_extract_string(arr, '$[' || pos || '].time') AS BIGINT))
             END AS sample_time,
             json_extract_string(arr, '$[' || pos || '].dataType') AS data_type
      FROM e)
"""

TELEMETRY_SIGNAL_SAMPLES_SQL = _SAMPLES + """
SELECT "partition", "offset", vid, signal, pos, value, sample_time, data_type FROM s
"""

_NUMERIC = """CASE WHEN data_type IN ('DOUBLE', 'INT32')
      AND regexp_matches(value, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$')
     THEN TRY_CAST(trim(value) AS DOUBLE) END"""

TELEMETRY_SIGNAL_HOURLY_STATS_SQL = _SAMPLES + """,
n AS (SELECT *, """ + _NUMERIC + """ AS num FROM s
      WHERE vid IS NOT NULL AND sample_time IS NOT NULL)
SELECT vid, signal, date_trunc('hour', sample_time) AS hour, count(*) AS samples,
       count(num) AS numeric_samples, avg(num) AS avg_value, min(num) AS min_value,
       max(num) AS max_value
FROM n GROUP BY 1, 2, 3
"""

TELEMETRY_LATEST_SIGNAL_VALUES_SQL = _SAMPLES + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY vid, signal
                                   ORDER BY sample_time DESC, "offset" DESC, "partition" DESC,
                                            pos DESC) AS rn
      FROM s WHERE vid IS NOT NULL AND sample_time IS NOT NULL)
SELECT vid, signal, sample_time, value, data_type FROM ranked WHERE rn = 1
"""

TELEMETRY_TABLE_KEYS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", decode(value) AS v FROM telemetry_records),
o AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
SELECT json_extract_string(o, '$.dimensions."TestVehicle.virtualId"') AS VID, "partition", "offset",
       CASE WHEN json_type(o, '$.collectionEventTime') IN ('BIGINT', 'UBIGINT')
            THEN epoch_ms(CAST(json_extract_string(o, '$.collectionEventTime') AS BIGINT))
       END AS collectionEventTime_ts,
       json_extract_string(o, '$.dimensions."TestVehicle.tenantId"') AS tenantID,
       json_extract_string(o, '$.campaignName') AS campaignName,
       json_extract_string(o, '$.eventId') AS eventId
FROM o WHERE json_extract_string(o, '$.dimensions."TestVehicle.virtualId"') IS NOT NULL
"""
