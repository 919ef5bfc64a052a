"""Person messages: versions, conformance, drift, latest state and publishing.

Persons arrive as JSON.  The email field was added mid-stream (schema v2);
some producers send ``dob_year`` as text, fractional salaries or an extra
``nickname``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.json import is_json_object, parse_payload
from rivulet.operators.dedupe import latest_per_key
from rivulet.operators.evolution import conform, read_versions, schema_drift
from rivulet.operators.formats import (avro_schema, from_protobuf, proto_descriptor, read_avro,
                                       read_schema_file, to_protobuf, write_avro,
                                       write_schema_file)
from rivulet.plans.common import distinct_payloads, records
from rivulet.plans.topics import publish, read_messages
from rivulet.schemas import PERSON, PERSON_FIELDS, PERSON_V2
from rivulet.session import scratch_path, use_utc
from rivulet.sources.topics import stream_table
from rivulet.streaming.runner import run, run_until_drained
from rivulet.streaming.sinks import write_landed_topic

# Registered schema the drift report checks payloads against.
REGISTERED = {"id": "integer", "firstname": "string", "middlename": "string",
              "lastname": "string", "dob_year": "integer", "dob_month": "integer",
              "gender": "string", "salary": "integer"}

# Reader schema: output name -> (source field, type).
READER = {"person_id": ("id", "bigint"), "first_name": ("firstname", "string"),
          "middle_name": ("middlename", "string"), "last_name": ("lastname", "string"),
          "birth_year": ("dob_year", "int"), "birth_month": ("dob_month", "int"),
          "gender": ("gender", "string"), "salary": ("salary", "decimal(12,2)"),
          "email": ("email", "string")}


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = distinct_payloads(records(spark, data_dir, "person_records"), "timestamp")
    return recs.filter(is_json_object(F.col("value")))


def versioned(recs: DataFrame) -> DataFrame:
    """Persons of either version as one table; ``schema_version`` is v2 when
    the payload has the email key (even with a null value)."""
    has_email = F.array_contains(F.json_object_keys("value"), "email")
    parsed = parse_payload(recs.withColumn("_v2", has_email), PERSON_V2,
                           keep=("partition", "offset", "timestamp", "_v2"))
    return parsed.withColumn("schema_version", F.when(F.col("_v2"), "v2").otherwise("v1")).drop("_v2")


def person_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct person records of either version as one table with ``schema_version``."""
    return versioned(_objects(spark, data_dir)).drop("timestamp")


def person_latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last message per person id by broker time, then partition, then offset
    (an arg-max aggregate: no person is gathered into one task)."""
    v = versioned(_objects(spark, data_dir)).filter(F.col("id").isNotNull())
    latest = latest_per_key(v, ["id"], ["timestamp", "partition", "offset"])
    return latest.select(*[f.name for f in PERSON_V2.fields], "timestamp")


def person_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct person records mapped to the reader schema (renamed, cast, defaulted, trimmed)."""
    return conform(_objects(spark, data_dir), READER, keep=("partition", "offset"))


def person_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person messages counted per (field, added/missing/retyped) against the registered schema."""
    recs = records(spark, data_dir, "person_records").select(
        F.col("value").cast("string").alias("value"))
    return schema_drift(recs.filter(is_json_object(F.col("value"))), "value", REGISTERED)


def persons(recs: DataFrame, keep=()) -> DataFrame:
    """The eight person fields with an integer salary (the Avro writer view)."""
    return parse_payload(recs.select(*keep, F.col("value").cast("string").alias("value")),
                         PERSON, keep=keep)


def keyed_messages(rows: DataFrame, partitions: int = 3) -> DataFrame:
    """Messages for a keyed topic: key = id as text, value = JSON of the
    non-null person fields, partition = id modulo ``partitions``."""
    return rows.select(F.col("id").cast("string").alias("key"),
                       F.to_json(F.struct(*PERSON_FIELDS)).alias("value"),
                       F.pmod(F.col("id"), F.lit(partitions)).cast("int").alias("partition"))


# ------------------------------------------------------------- encodings

PROTO_MESSAGE = "Person"


def person_avro_schema() -> str:
    """The one explicit Avro writer schema: the eight fields in order, each a
    union of null and its type."""
    return avro_schema(PERSON, "Person", "rivulet.person")


def person_proto_schema():
    """Person for Protobuf: salary is double, so fractional salaries survive."""
    return T.StructType([f if f.name != "salary" else T.StructField("salary", T.DoubleType())
                         for f in PERSON.fields])


def avro_stream(spark: SparkSession, source: DataFrame, out_dir: str, schema_file: str,
                checkpoint: str, trigger: str | None = "drain"):
    """Encode a stream of JSON person records as Avro files with the explicit
    writer schema, stored beside them in ``schema_file``."""
    schema_json = person_avro_schema()
    write_schema_file(spark, schema_json, schema_file)
    rows = persons(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_avro(batch, f"{out_dir}/batch={batch_id}", schema_json, mode="overwrite")

    return run(rows.writeStream.foreachBatch(write), checkpoint, trigger)


def decode_avro(spark: SparkSession, out_dir: str, schema_file: str) -> DataFrame:
    """Avro person messages decoded with the schema file, fields lifted to columns."""
    return read_avro(spark, out_dir, read_schema_file(spark, schema_file)).select(*PERSON_FIELDS)


def _avro_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    work = scratch_path(spark, "person_avro")
    source = stream_table(spark, data_dir, "person_records")
    run_until_drained(avro_stream(spark, source, f"{work}/messages", f"{work}/person.avsc",
                                  f"{work}/checkpoint"))
    return decode_avro(spark, f"{work}/messages", f"{work}/person.avsc")


def person_json_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream persons to Avro with the explicit writer schema and return the decoded messages."""
    return _avro_roundtrip(spark, data_dir)


def person_avro_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avro person messages (as written from the topic) decoded with the stored schema file."""
    return _avro_roundtrip(spark, data_dir)


def protobuf_messages(rows: DataFrame) -> DataFrame:
    schema = person_proto_schema()
    desc = proto_descriptor(schema, PROTO_MESSAGE, "rivulet.person")
    return to_protobuf(rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]),
                       desc, PROTO_MESSAGE)


def decode_protobuf(messages: DataFrame, col: str = "value") -> DataFrame:
    schema = person_proto_schema()
    desc = proto_descriptor(schema, PROTO_MESSAGE, "rivulet.person")
    return from_protobuf(messages, col, desc, PROTO_MESSAGE, schema)


def protobuf_stream(spark: SparkSession, source: DataFrame, target: str, checkpoint: str,
                    trigger: str | None = "drain"):
    """Encode a stream of JSON person records as Protobuf messages to a topic."""


    schema = person_proto_schema()
    parsed = parse_payload(source.select(F.col("value").cast("string").alias("value")),
                           T.StructType(schema.fields))
    return run(write_landed_topic(protobuf_messages(parsed), target), checkpoint, trigger)


def _protobuf_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    work = scratch_path(spark, "person_protobuf")
    source = stream_table(spark, data_dir, "person_records")
    run_until_drained(protobuf_stream(spark, source, f"{work}/topic", f"{work}/checkpoint"))
    return decode_protobuf(spark.read.schema("value binary").parquet(f"{work}/topic"))


def person_json_to_protobuf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream persons to proto3 Person messages and return them decoded."""
    return _protobuf_roundtrip(spark, data_dir)


def person_protobuf_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protobuf Person messages (as written from the topic) decoded with the descriptor."""
    return _protobuf_roundtrip(spark, data_dir)


def person_publish_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each distinct person with an id once, keyed by id, to partition
    id mod 3 of a topic; returns the topic's messages."""
    recs = distinct_payloads(records(spark, data_dir, "person_records"))
    rows = persons(recs).filter(F.col("id").isNotNull())
    path = scratch_path(spark, "person_topic")
    publish(keyed_messages(rows), path)
    return read_messages(spark, path)


# Reference SQL (DuckDB) over person_records.

_INT = """CASE WHEN json_type(o, '$.{f}') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(o, '$.{f}') AS INTEGER) END AS {f}"""
_DBL = """CASE WHEN json_type(o, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN TRY_CAST(json_extract_string(o, '$.{f}') AS DOUBLE) END AS {f}"""
_STR = "json_extract_string(o, '$.{f}') AS {f}"


def _person_fields(salary: str) -> str:
    kinds = {"id": _INT, "firstname": _STR, "middlename": _STR, "lastname": _STR,
             "dob_year": _INT, "dob_month": _INT, "gender": _STR, "salary": salary}
    return ",\n  ".join(k.format(f=f) for f, k in kinds.items())


_PERSON_DISTINCT_OBJECTS = """
WITH r AS (SELECT DISTINCT "partition", "offset", timestamp, decode(value) AS v FROM person_records),
o AS (SELECT *, v AS o FROM r WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
f AS (SELECT "partition", "offset", timestamp, o,
  """ + _person_fields(_DBL) + """,
  json_extract_string(o, '$.email') AS email,
  CASE WHEN list_contains(json_keys(o), 'email') THEN 'v2' ELSE 'v1' END AS schema_version
  FROM o)
"""

PERSON_SCHEMA_VERSIONS_SQL = _PERSON_DISTINCT_OBJECTS + """
SELECT "partition", "offset", id, firstname, middlename, lastname, dob_year, dob_month, gender,
       salary, email, schema_version FROM f
"""

PERSON_LATEST_RECORD_SQL = _PERSON_DISTINCT_OBJECTS + """,
r2 AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, "partition" DESC,
                                    "offset" DESC) AS rn FROM f WHERE id IS NOT NULL)
SELECT id, firstname, middlename, lastname, dob_year, dob_month, gender, salary, email, timestamp
FROM r2 WHERE rn = 1
"""

PERSON_JSON_TO_AVRO_SQL = """
WITH r AS (SELECT decode(value) AS v FROM person_records),
o AS (SELECT CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
SELECT """ + _person_fields(_INT) + """ FROM o
"""

PERSON_JSON_TO_PROTOBUF_SQL = """
WITH r AS (SELECT decode(value) AS v FROM person_records),
o AS (SELECT CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r),
f AS (SELECT """ + _person_fields(_DBL) + """ FROM o)
SELECT coalesce(id, 0) AS id, coalesce(firstname, '') AS firstname,
       coalesce(middlename, '') AS middlename, coalesce(lastname, '') AS lastname,
       coalesce(dob_year, 0) AS dob_year, coalesce(dob_month, 0) AS dob_month,
       coalesce(gender, '') AS gender, coalesce(salary, 0.0) AS salary
FROM f
"""

PERSON_SCHEMA_DRIFT_SQL = """
WITH o AS (SELECT decode(value) AS v FROM person_records
           WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
k AS (SELECT v, unnest(json_keys(v)) AS field FROM o),
p AS (SELECT field,
             CASE WHEN field NOT IN ('id', 'firstname', 'middlename', 'lastname', 'dob_year',
                                     'dob_month', 'gender', 'salary') THEN 'added'
                  WHEN json_type(v, '$."' || field || '"') = 'NULL' THEN NULL
                  WHEN field IN ('id', 'dob_year', 'dob_month', 'salary')
                       AND json_type(v, '$."' || field || '"') NOT IN ('BIGINT', 'UBIGINT')
                       THEN 'retyped'
                  WHEN field IN ('firstname', 'middlename', 'lastname', 'gender')
                       AND json_type(v, '$."' || field || '"') <> 'VARCHAR' THEN 'retyped'
             END AS status
      FROM k),
m AS (SELECT f.field, 'missing' AS status
      FROM o, (VALUES ('id'), ('firstname'), ('middlename'), ('lastname'), ('dob_year'),
                      ('dob_month'), ('gender'), ('salary')) AS f(field)
      WHERE NOT list_contains(json_keys(v), f.field))
SELECT field, status, count(*) AS records, status <> 'added' AS breaking
FROM (SELECT * FROM p WHERE status IS NOT NULL UNION ALL SELECT * FROM m)
GROUP BY field, status
"""

PERSON_CONFORM_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", decode(value) AS v FROM person_records),
o AS (SELECT "partition", "offset", v AS o FROM r WHERE json_valid(v) AND json_type(v) = 'OBJECT')
SELECT "partition", "offset",
       TRY_CAST(json_extract_string(o, '$.id') AS BIGINT) AS person_id,
       json_extract_string(o, '$.firstname') AS first_name,
       json_extract_string(o, '$.middlename') AS middle_name,
       json_extract_string(o, '$.lastname') AS last_name,
       TRY_CAST(json_extract_string(o, '$.dob_year') AS INTEGER) AS birth_year,
       TRY_CAST(json_extract_string(o, '$.dob_month') AS INTEGER) AS birth_month,
       json_extract_string(o, '$.gender') AS gender,
       TRY_CAST(json_extract_string(o, '$.salary') AS DECIMAL(12, 2)) AS salary,
       json_extract_string(o, '$.email') AS email
FROM o
"""


def stored_versions(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Person Parquet files written before and after ``email`` was added, read
    as one table: file schemas are merged and older files read email as null."""
    cols = ["partition", "offset", *[f.name for f in PERSON_V2.fields]]
    return read_versions(spark, paths).select(*cols)
