"""A catalogue of the fields that topic payloads hold, nested ones included.

Producers add, drop and retype fields without notice.  The catalogue lists every
path with the types seen under it, how many records hold it and since when, so a
new field, a vanished one or a changed type shows as a row.
"""

from __future__ import annotations

import json
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.common import records

TOPICS = ("telemetry_records", "viewing_records", "sensor_records", "person_records")
SHAPE = "topic string, partition int, offset bigint, timestamp timestamp, fields array<string>"
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer"}


def _not_json(name: str):
    raise ValueError(f"{name} is no JSON value")


def payload_fields(text: str | None) -> list[str] | None:
    """Every distinct field inside a JSON object, sorted; None for any other text.

    A field is the type of a value with its path behind it: types hold no slash, paths start with
    one.  A number of whole value is an ``integer`` however it is written, others a ``fraction``.
    """
    try:
        payload = json.loads(text or "", parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None
    if not isinstance(payload, dict):
        return None
    found, open_nodes = set(), [("", payload)]
    while open_nodes:
        path, node = open_nodes.pop()
        for name, value in node.items() if isinstance(node, dict) else (("*", v) for v in node):
            kind = _TYPES.get(type(value)) or ("fraction" if value % 1 > 0 else "integer")
            below = f"{path}/{name}"
            found.add(kind + below)
            if kind in ("object", "array"):
                open_nodes.append((below, value))
    return sorted(f.encode("utf-8", "replace").decode() for f in found)


def _shapes(batches):
    for batch in batches:
        # A payload cut inside a character isn't UTF-8; as in Spark's own parser, such bytes count as U+FFFD.
        fields = [payload_fields(v.decode("utf-8", "replace")) for v in batch.column("value").to_pylist()]
        keys = batch.select(["topic", "partition", "offset", "timestamp"])
        yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(fields, pa.list_(pa.string()))],
                                         [*keys.schema.names, "fields"])


def catalogue(recs: DataFrame) -> DataFrame:
    """One row per (topic, path, type) that occurs in the payloads of topic records.

    Each record is first reduced to its list of fields, so payloads themselves are never shuffled,
    and records with equal lists are counted together before the lists are spread into rows.
    Redelivered copies count once; payloads that are no JSON object are left out.  Payloads are
    walked in Python, which took a sixth of the time that variant functions took.
    """
    raw = recs.select("topic", "partition", "offset", "timestamp", F.col("value").cast("binary").alias("value"))
    shapes = raw.where("value is not null").mapInArrow(_shapes, SHAPE).where("fields is not null").distinct()
    alike = (shapes.groupBy("topic", "fields")
             .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    kind = F.substring_index("field", "/", 1)
    return (alike.select("topic", F.explode("fields").alias("field"), "n", "first", "last")
            .groupBy("topic", F.substr("field", F.length(kind) + 1).alias("path"), kind.alias("type"))
            .agg(F.sum("n").alias("records"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")))


def topic_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field in the payloads of all four topics, with its types, records and dates."""
    return catalogue(reduce(DataFrame.unionByName, (records(spark, data_dir, t) for t in TOPICS)))
