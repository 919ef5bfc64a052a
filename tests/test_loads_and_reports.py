"""Loads with an account, exports, compaction and resumable reports on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rivulet.functions.json import parse_payload
from rivulet.operators.compaction import compact_partitions, partition_files
from rivulet.plans import loads, reports
from rivulet.schemas import ENVELOPE, VIEWING
from rivulet.sinks.tables import ensure_table, sync_partitions, write_partitioned

WHEN = dt.datetime(2024, 3, 5, 12)


def envelopes(spark, values: list) -> object:
    rows = [(None, None if v is None else v.encode(), "t", 0, k, WHEN) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="rivulet-test-")


TYPED = [
    ('{"userid": "u", "channelid": 3, "genre": "a"}', ("u", 3, "a")),
    ('{"userid": 7, "channelid": "3", "genre": null}', (None, None, None)),
    ('{"userid": {"a": 1}, "genre": ["x"]}', (None, None, None)),
    ('{"userid": true, "genre": "true"}', (None, None, "true")),
    ('{"title": {"genre": 5}, "userid": "say \\"genre\\": 5", "genre": "kept"}', ('say "genre": 5', None, "kept")),
    ('{"userid": "cut', (None, None, None)),
    ("[1]", (None, None, None)),
    (None, (None, None, None)),
]


def test_text_fields_with_another_type_are_null(spark):
    want = [w for _, w in TYPED]
    texts = spark.createDataFrame([(k, v) for k, (v, _) in enumerate(TYPED)], "k int, value string")
    found = parse_payload(texts, VIEWING, keep=("k",)).orderBy("k").select("userid", "channelid", "genre")
    assert [tuple(r) for r in found.collect()] == want
    folder = fresh_dir()
    texts.write.parquet(f"{folder}/in")
    stream = spark.readStream.schema(texts.schema).parquet(f"{folder}/in")
    name = f"typed_{os.getpid()}"
    query = parse_payload(stream, VIEWING, keep=("k",)).writeStream.format("memory").queryName(name).start()
    query.processAllAvailable()
    query.stop()
    assert [tuple(r) for r in spark.table(name).orderBy("k").select("userid", "channelid", "genre").collect()] == want


def test_every_record_is_accounted_for(spark):
    folder = fresh_dir()
    good, bad = ['{"a": 1}', "{}", '{"a": 1}'], [None, "[1]", "{", "5", ""]
    once = envelopes(spark, good + bad)
    once.unionAll(once.where("offset < 4")).write.parquet(f"{folder}/some_topic.parquet")
    once.where("false").write.parquet(f"{folder}/empty.parquet")
    for _ in range(2):
        found = loads.load_topics(spark, folder, f"{folder}/tables", ["some_topic", "empty"]).collect()
        assert [tuple(r) for r in found] == [("some_topic", 12, 4, 5, 3), ("empty", 0, 0, 0, 0)]
        kept, rejected = (loads.loaded_topic(spark, f"{folder}/tables/some_topic", q) for q in (False, True))
        assert sorted(r.offset for r in kept.collect()) == [0, 1, 2] and rejected.count() == 5


def test_compaction_keeps_rows_and_leaves_compact_days(spark):
    location, name = fresh_dir() + "/t", f"compacted_{os.getpid()}"
    ensure_table(spark, name, "id long, day string", ["day"], location)
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 > 0, (F.col("id") % 3).cast("string")).alias("day"))
    for k in range(5):
        write_partitioned(rows.where((F.col("id") % 5 == k) & ((F.col("day") != "2") | F.col("day").isNull())), location, ["day"])
    write_partitioned(rows.where("day = '2'"), location, ["day"])
    sync_partitions(spark, name)
    before = {r.day: r for r in partition_files(spark.table(name), ["day"]).collect()}
    assert before[None].files == before["1"].files == 5 and before["2"].files == 1
    untouched = spark.table(name).where("day = '2'").select("_metadata.file_path").distinct().collect()
    compact_partitions(spark, name, location, ["day"], int(before["1"].bytes / 1.5))
    after = {r.day: r for r in partition_files(spark.table(name), ["day"]).collect()}
    assert after["1"].files == 2 and {d: r.rows for d, r in after.items()} == {None: 2000, "1": 2000, "2": 2000}
    assert spark.table(name).select("id").distinct().count() == 6000
    assert spark.table(name).where("day = '2'").select("_metadata.file_path").distinct().collect() == untouched


def test_a_failed_report_goes_on_from_the_saved_records(spark):
    folder = fresh_dir()
    message = {"dimensions": {"TestVehicle.virtualId": "v"}, "collectionEventTime": 1709640000000,
               "signals": {"Vehicle.Speed": [{"value": "10", "time": 1, "dataType": "DOUBLE"},
                                             {"value": "NaN", "time": 2, "dataType": "DOUBLE"}]}}
    envelopes(spark, [json.dumps(message)]).write.parquet(f"{folder}/telemetry_records.parquet")
    registry = spark.createDataFrame([("v", "t", "m", None)], "virtual_id string, tenant_id string, model string, fleet string")
    telemetry = lambda: reports.distinct_telemetry(spark, folder, fields=("signals", "collectionEventTime"))
    with open(f"{folder}/blocked", "w"):
        pass
    with pytest.raises(Exception):
        reports.write_daily_report(spark, telemetry, registry, f"{folder}/work", f"{folder}/blocked/report")

    def unread():
        raise AssertionError("the rerun read the telemetry again")

    found = reports.write_daily_report(spark, unread, registry, f"{folder}/work", f"{folder}/report").collect()
    assert [tuple(r) for r in found] == [("v", dt.date(2024, 3, 5), "t", "m", None, 1, 10.0, 10.0, None)]
