"""Declared schemas for the message payloads and files the jobs read.

Streams always get a declared schema; nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Record layout of a message topic as a reader receives it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

VIEWING = T.StructType([
    T.StructField("userid", T.StringType()),
    T.StructField("user_location", T.StringType()),
    T.StructField("channelid", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("lastactive", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("watchfrequency", T.IntegerType()),
    T.StructField("etags", T.StringType()),
])

SAMPLE = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("dataType", T.StringType()),
])

TELEMETRY = T.StructType([
    T.StructField("campaignName", T.StringType()),
    T.StructField("vehicleName", T.StringType()),
    T.StructField("eventId", T.StringType()),
    T.StructField("collectionEventTime", T.LongType()),
    T.StructField("dimensions", T.MapType(T.StringType(), T.StringType())),
    T.StructField("signals", T.MapType(T.StringType(), T.ArrayType(SAMPLE))),
])

# The sensor time is read as text and parsed separately, so a garbled time
# never turns the whole record into nulls.
SENSOR = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("temperature", T.IntegerType()),
    T.StructField("pressure", T.IntegerType()),
    T.StructField("pitch", T.StringType()),
    T.StructField("roll", T.StringType()),
    T.StructField("yaw", T.StringType()),
    T.StructField("count", T.LongType()),
])

SENSOR_TABLE_DDL = (
    "client_id string, timestamp timestamp, humidity int, temperature int, "
    "pressure int, pitch string, roll string, yaw string, count bigint, day date")

SENSOR_REQUIRED = ("client_id", "humidity", "temperature", "pressure",
                   "pitch", "roll", "yaw", "count")

# Person as the Avro writer schema sees it: salary is an integer.
PERSON = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("middlename", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("dob_year", T.IntegerType()),
    T.StructField("dob_month", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("salary", T.IntegerType()),
])

# Person with a double salary and the email field added mid-stream.
PERSON_V2 = T.StructType(
    [f if f.name != "salary" else T.StructField("salary", T.DoubleType())
     for f in PERSON.fields]
    + [T.StructField("email", T.StringType())])

PERSON_FIELDS = [f.name for f in PERSON.fields]

PEOPLE_CSV = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.StringType()),
])

# Coordinates keep six fractional digits instead of the rounding default.
ZIPCODE = T.StructType([
    T.StructField("RecordNumber", T.IntegerType()),
    T.StructField("Zipcode", T.IntegerType()),
    T.StructField("ZipCodeType", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("LocationType", T.StringType()),
    T.StructField("Lat", T.DecimalType(12, 6)),
    T.StructField("Long", T.DecimalType(12, 6)),
    T.StructField("Xaxis", T.DecimalType(12, 6)),
    T.StructField("Yaxis", T.DecimalType(12, 6)),
    T.StructField("Zaxis", T.DecimalType(12, 6)),
    T.StructField("WorldRegion", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("LocationText", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Decommisioned", T.BooleanType()),
])

KEYED_COLUMNS = ["id", "creation_date", "last_update_time", "status", "amount", "batch"]
