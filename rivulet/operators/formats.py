"""Avro and Protobuf encodings of rows.

Avro: Spark's built-in Avro file format, always with one explicit writer
schema (every field a union of null and its type) that readers use as the
reader schema too.  The per-message ``to_avro``/``from_avro`` functions need
the spark-avro package; when it is absent, messages are stored as Avro files.

Protobuf: proto3 messages built from a descriptor made in Python, encoded and
decoded in Arrow batches inside Spark tasks (the protobuf runtime is the
per-row helper; Spark partitions and moves the work).  Proto3 scalars cannot
tell unset from default, so a null text encodes as empty text and a null
number as 0.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_AVRO_TYPES = {T.IntegerType: "int", T.LongType: "long", T.StringType: "string",
               T.DoubleType: "double", T.FloatType: "float", T.BooleanType: "boolean",
               T.BinaryType: "bytes"}


def avro_schema(schema: T.StructType, name: str, namespace: str = "rivulet") -> str:
    """Avro record schema (JSON) for a flat struct; every field nullable."""
    fields = []
    for f in schema.fields:
        avro_type = _AVRO_TYPES.get(type(f.dataType))
        if avro_type is None:
            raise TypeError(f"no Avro mapping for {f.dataType}")
        fields.append({"name": f.name, "type": ["null", avro_type], "default": None})
    return json.dumps({"type": "record", "name": name, "namespace": namespace, "fields": fields})


def write_schema_file(spark: SparkSession, schema_json: str, path: str) -> None:
    """Store a schema document as a one-line text file (any Hadoop file system)."""
    spark.createDataFrame([(schema_json,)], "value string").coalesce(1).write.mode(
        "overwrite").text(path)


def read_schema_file(spark: SparkSession, path: str) -> str:
    return spark.read.text(path).first()[0]


def write_avro(df: DataFrame, path: str, schema_json: str, mode: str = "append") -> None:
    df.write.mode(mode).format(AVRO_FORMAT).option("avroSchema", schema_json).save(path)


def read_avro(spark: SparkSession, path: str, schema_json: str) -> DataFrame:
    """Avro files decoded with an explicit reader schema."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", schema_json).load(path)


# ---------------------------------------------------------------- Protobuf

_PROTO_TYPES = {T.IntegerType: "TYPE_INT32", T.LongType: "TYPE_INT64",
                T.StringType: "TYPE_STRING", T.DoubleType: "TYPE_DOUBLE",
                T.FloatType: "TYPE_FLOAT", T.BooleanType: "TYPE_BOOL"}


def proto_descriptor(schema: T.StructType, message: str, package: str = "rivulet") -> bytes:
    """A serialized FileDescriptorSet with one proto3 message whose fields are
    numbered 1..n in schema order, all plain scalars."""
    from google.protobuf import descriptor_pb2

    fd = descriptor_pb2.FileDescriptorProto(name=f"{message.lower()}.proto", package=package,
                                            syntax="proto3")
    msg = fd.message_type.add(name=message)
    for i, f in enumerate(schema.fields, start=1):
        kind = _PROTO_TYPES.get(type(f.dataType))
        if kind is None:
            raise TypeError(f"no proto3 scalar for {f.dataType}")
        msg.field.add(name=f.name, number=i,
                      type=getattr(descriptor_pb2.FieldDescriptorProto, kind),
                      label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
    return descriptor_pb2.FileDescriptorSet(file=[fd]).SerializeToString()


def _message_class(descriptor_set: bytes, message: str):
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fds = descriptor_pb2.FileDescriptorSet.FromString(descriptor_set)
    pool = descriptor_pool.DescriptorPool()
    for fd in fds.file:
        pool.Add(fd)
    full = f"{fds.file[0].package}.{message}" if fds.file[0].package else message
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(full))


def to_protobuf(df: DataFrame, descriptor_set: bytes, message: str,
                out: str = "value") -> DataFrame:
    """Encode every row as one binary proto3 message (column ``out``)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cls = _message_class(descriptor_set, message)
        for batch in batches:
            payloads = [cls(**{k: v for k, v in row.items() if v is not None}).SerializeToString()
                        for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(payloads, pa.binary())], [out])

    return df.mapInArrow(encode, f"{out} binary")


def from_protobuf(df: DataFrame, col: str, descriptor_set: bytes, message: str,
                  schema: T.StructType) -> DataFrame:
    """Decode binary proto3 messages into the columns of ``schema``;
    undecodable bytes give a row of nulls."""
    names, arrow = schema.fieldNames(), to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from google.protobuf.message import DecodeError

        cls = _message_class(descriptor_set, message)
        for batch in batches:
            rows = []
            for raw in batch.column(0).to_pylist():
                try:
                    m = cls.FromString(raw) if raw is not None else None
                except DecodeError:
                    m = None
                rows.append({n: getattr(m, n) for n in names} if m is not None else {})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return df.select(col).mapInArrow(decode, schema)
