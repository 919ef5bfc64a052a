"""Keyed upserts, partitioned writes, stream restarts, file parsing and codecs
on small rows built by the tests (made up for the test, not real records)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rivulet.operators.evolution import conform, schema_drift
from rivulet.operators.formats import (avro_schema, proto_descriptor, from_protobuf, read_avro,
                                       to_protobuf, write_avro)
from rivulet.operators.upsert import retain_commits
from rivulet.plans import keyed, person, viewing
from rivulet.schemas import ENVELOPE, PERSON
from rivulet.sinks.tables import write_partitioned, write_sized
from rivulet.sources.topics import stream_envelopes
from rivulet.streaming.runner import run_until_drained

CHANGE_SCHEMA = ("id string, creation_date string, last_update_time string, batch int, "
                 "status string, amount double")


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="rivulet-test-")


def _snapshot(table):
    return sorted(tuple(r) for r in table.snapshot().select(*keyed.KEYED_COLUMNS).collect())


def test_upsert_rules(spark):
    rows = [
        ("1", "2024-03-01", "2024-03-01T10:00:00.000000Z", 1, "open", 1.0),
        ("1", "2024-03-01", "2024-03-01T09:00:00.000000Z", 2, "stale", 2.0),     # older: loses
        ("2", "2024-03-01", "2024-03-01T10:00:00.000000Z", 1, "open", 1.0),
        ("2", "2024-03-01", "2024-03-01T10:00:00.000000Z", 2, "tie", 3.0),       # tie: incoming wins
        ("3", "2024-03-01", "2024-03-01T10:00:00.000000Z", 1, "a", 1.0),
        ("3", "2024-03-02", "2024-03-02T10:00:00.000000Z", 2, "moved", 1.0),     # second partition
        ("4", "2024-03-01", "2024-03-01T10:00:00.000000Z", 2, "b", 1.0),
        ("4", "2024-03-01", "2024-03-01T10:00:00.000000Z", 2, "c", 0.5),         # same-commit tie
        (None, "2024-03-01", "2024-03-01T10:00:00.000000Z", 2, "x", 1.0),        # null key
        ("5", "2024-03-01", None, 2, "x", 1.0),                                   # null ordering
    ]
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    table = keyed.load_commits(keyed.keyed_table(spark, fresh_dir()), df)
    assert _snapshot(table) == sorted([
        ("1", "2024-03-01", "2024-03-01T10:00:00.000000Z", "open", 1.0, 1),
        ("2", "2024-03-01", "2024-03-01T10:00:00.000000Z", "tie", 3.0, 2),
        ("3", "2024-03-01", "2024-03-01T10:00:00.000000Z", "a", 1.0, 1),
        ("3", "2024-03-02", "2024-03-02T10:00:00.000000Z", "moved", 1.0, 2),
        ("4", "2024-03-01", "2024-03-01T10:00:00.000000Z", "c", 0.5, 2),
    ])
    before = _snapshot(table)
    table.upsert(df.filter(F.col("batch") == 2), 2)          # a replayed commit
    assert _snapshot(table) == before
    assert sorted(tuple(r) for r in table.snapshot_as_of(1).collect()) == sorted([
        ("1", "2024-03-01T10:00:00.000000Z", "open", 1.0, 1, "2024-03-01"),
        ("2", "2024-03-01T10:00:00.000000Z", "open", 1.0, 1, "2024-03-01"),
        ("3", "2024-03-01T10:00:00.000000Z", "a", 1.0, 1, "2024-03-01"),
    ])


def test_upsert_matches_one_shot_rule_on_test_tables(spark, data_root):
    rows = keyed.changes(spark, os.path.join(data_root, "odd"))
    table = keyed.load_commits(keyed.keyed_table(spark, fresh_dir()), rows)
    got = table.snapshot().select(*keyed.KEYED_COLUMNS)
    want = keyed.expected_snapshot(rows)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_retain_commits_keeps_versions_of_last_commits(spark):
    hist = spark.createDataFrame([("a", 1, "v1"), ("a", 2, "v2"), ("a", 5, "v5"), ("b", 1, "w1")],
                                 "k string, batch int, val string")
    got = sorted(tuple(r) for r in retain_commits(hist, ["k"], "batch", 2).collect())
    # Last two commits are 2 and 5: a@2 (visible at 2), a@5, and b@1 (never superseded).
    assert got == [("a", 2, "v2"), ("a", 5, "v5"), ("b", 1, "w1")]


def test_dynamic_overwrite_replaces_only_written_partitions(spark):
    path = fresh_dir() + "/t"
    first = spark.createDataFrame([(1, "d1"), (2, "d2")], "x int, day string")
    write_partitioned(first, path, ["day"], mode="overwrite")
    write_partitioned(spark.createDataFrame([(3, "d2")], "x int, day string"), path, ["day"],
                      mode="overwrite")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("x", "day").collect())
    assert got == [(1, "d1"), (3, "d2")]


def test_sized_write_keeps_every_row(spark):
    path = fresh_dir() + "/sized"
    df = spark.range(5000).withColumn("s", F.lpad(F.col("id").cast("string"), 50, "x"))
    write_sized(df, path, target_bytes=64 * 1024)
    back = spark.read.parquet(path)
    assert back.exceptAll(df).count() == 0 and back.count() == 5000
    assert 1 < len([f for f in os.listdir(path) if f.endswith(".parquet")]) < 50


def _envelopes(spark, payloads, start=0):
    now = dt.datetime(2024, 3, 1, 12, 0)
    rows = [(None, None if p is None else p.encode(), "viewing", 0, start + i, now)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_stream_restart_processes_only_new_files(spark):
    work = fresh_dir()
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    first = [json.dumps({"userid": "u1", "watchfrequency": 2}), "{broken", None]
    second = [json.dumps({"userid": "u2", "watchfrequency": 7})]
    _envelopes(spark, first).coalesce(1).write.parquet(f"{src}/arrival=a")
    run_until_drained(viewing.impressions_stream(spark, stream_envelopes(spark, src, max_files=1),
                                                 out, ckpt))
    run_until_drained(viewing.impressions_stream(spark, stream_envelopes(spark, src, max_files=1),
                                                 out, ckpt))
    assert viewing.read_impressions(spark, out).count() == 3
    _envelopes(spark, second, start=10).coalesce(1).write.parquet(f"{src}/arrival=b")
    run_until_drained(viewing.impressions_stream(spark, stream_envelopes(spark, src, max_files=1),
                                                 out, ckpt))
    got = sorted((r["userid"] or "", r["impression"])
                 for r in viewing.read_impressions(spark, out).collect())
    assert got == [("", "favorite"), ("", "favorite"), ("u1", "neutral"), ("u2", "like")]
    batch = viewing.label_impressions(_envelopes(spark, first + second))
    assert viewing.read_impressions(spark, out).exceptAll(batch).count() == 0


def _people(spark):
    # Made-up persons for the test.
    return spark.createDataFrame(
        [(1, "Ana", "", None, 1990, 5, "F", 100), (None, None, None, None, None, None, None, None),
         (3, "Zoë", "Q", "Ng", -1, 0, "", -5)], PERSON)


def test_avro_round_trip_keeps_nulls_and_empty_text(spark):
    path = fresh_dir() + "/avro"
    schema = avro_schema(PERSON, "Person")
    write_avro(_people(spark), path, schema)
    back = read_avro(spark, path, schema)
    assert back.exceptAll(_people(spark)).count() == 0 and back.count() == 3


def _landed_persons(spark) -> str:
    """A folder with the person topic as a table of several part files; the persons are made up."""
    root = fresh_dir()
    _envelopes(spark, ['{"id": 1, "firstname": ""}', '{"id": 2}', "{broken"]).repartition(3).write.parquet(
        f"{root}/person_records.parquet")
    return root


def test_avro_decoding_reads_a_topic_of_several_files(spark):
    got = person.person_avro_decode(spark, _landed_persons(spark)).select("id", "firstname").collect()
    assert sorted(map(tuple, got), key=str) == [(1, ""), (2, None), (None, None)]


def test_protobuf_keeps_large_integers_beside_nulls_and_nan(spark):
    df = spark.createDataFrame([(9007199254740993, float("nan")), (None, 1.5)], "n bigint, x double").coalesce(1)
    desc = proto_descriptor(df.schema, "Pair")
    back = from_protobuf(to_protobuf(df, desc, "Pair"), "value", desc, "Pair", df.schema)
    assert {(r["n"], str(r["x"])) for r in back.collect()} == {(9007199254740993, "nan"), (0, "1.5")}


def test_protobuf_round_trip_uses_defaults_for_nulls(spark):
    desc = proto_descriptor(PERSON, "Person")
    msgs = to_protobuf(_people(spark), desc, "Person")
    back = sorted(tuple(r) for r in from_protobuf(msgs, "value", desc, "Person", PERSON).collect())
    assert back == sorted([(1, "Ana", "", "", 1990, 5, "F", 100), (0, "", "", "", 0, 0, "", 0),
                           (3, "Zoë", "Q", "Ng", -1, 0, "", -5)])


def test_conform_casts_and_defaults(spark):
    recs = spark.createDataFrame([('{"id": "7", "dob_year": "1985", "nickname": "x"}',),
                                  ('{"id": 8, "dob_year": "soon", "email": "e"}',)], "value string")
    reader = {"person_id": ("id", "bigint"), "birth_year": ("dob_year", "int"),
              "email": ("email", "string")}
    got = sorted(tuple(r) for r in conform(recs, reader).collect())
    assert got == [(7, 1985, None), (8, None, "e")]


def test_schema_drift_statuses(spark):
    recs = spark.createDataFrame([('{"id": 1, "salary": 1.5, "nickname": "n"}',),
                                  ('{"id": "2", "salary": null}',)], "value string")
    got = {(r["field"], r["status"]): (r["records"], r["breaking"])
           for r in schema_drift(recs, "value", {"id": "integer", "salary": "integer",
                                                 "name": "string"}).collect()}
    assert got == {("salary", "retyped"): (1, True), ("nickname", "added"): (1, False),
                   ("id", "retyped"): (1, True), ("name", "missing"): (2, True)}


def test_upsert_keeps_stored_rows_of_a_null_partition(spark):
    from rivulet.operators.upsert import KeyedTable

    table = KeyedTable(spark, fresh_dir(), "k string, t int, p string", keys=["k"],
                       order_by=F.col("t"), partition_by=["p"])
    table.upsert(spark.createDataFrame([("a", 1, None), ("b", 1, None), ("c", 1, "x")],
                                       "k string, t int, p string"), 1)
    table.upsert(spark.createDataFrame([("a", 2, None)], "k string, t int, p string"), 2)
    got = sorted(tuple(r) for r in table.snapshot().collect())
    assert got == [("a", 2, None), ("b", 1, None), ("c", 1, "x")]


def test_upsert_is_independent_of_commit_boundaries(spark):
    import random

    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 1)
    times = rnd.sample(range(100000), 300)          # unique ordering values
    rows = [(str(rnd.randint(0, 40)), f"2024-03-0{rnd.randint(1, 3)}",
             (base + dt.timedelta(seconds=t)).strftime("%Y-%m-%dT%H:%M:%S.000000Z"),
             0, rnd.choice(["open", "closed"]), float(rnd.randint(0, 9)))
            for t in times]
    snapshots = []
    for commits in (1, 3, 7):
        split = [(r[0], r[1], r[2], 1 + i % commits, r[4], r[5]) for i, r in enumerate(rows)]
        df = spark.createDataFrame(split, CHANGE_SCHEMA)
        table = keyed.load_commits(keyed.keyed_table(spark, fresh_dir()), df)
        snapshots.append(sorted(tuple(r)[:5] for r in
                                table.snapshot().select(*keyed.KEYED_COLUMNS).collect()))
    assert snapshots[0] == snapshots[1] == snapshots[2]


def test_upsert_keeps_every_partition_over_several_commits(spark):
    """A commit that touches many partitions registers and keeps them all."""
    from rivulet.operators.upsert import KeyedTable
    from rivulet.sinks.tables import ensure_table

    ddl, path, name = "k int, t int, batch int, p int", fresh_dir(), "many_partitions"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    ensure_table(spark, name, ddl, ["p"], f"{path}/data")
    table = KeyedTable(spark, path, ddl, keys=["k"], order_by=F.col("t"), partition_by=["p"],
                       catalog_table=name)
    n = 1100  # more than one ALTER TABLE statement names
    for commit, rows in enumerate((n, n + 20, n), 1):
        table.upsert(spark.range(rows).select(F.col("id").cast("int").alias("k"), F.lit(commit).alias("t"),
                                              F.lit(0).alias("batch"), F.col("id").cast("int").alias("p")), commit)
    assert table.snapshot().groupBy("t").count().orderBy("t").collect() == [(2, 20), (3, n)]
    spark.sql(f"DROP TABLE {name}")


def test_new_keys_leave_stored_files_alone(spark):
    import glob

    from rivulet.operators.upsert import KeyedTable

    ddl, path = "k string, t int, m map<string,string>, p string", fresh_dir()
    table = KeyedTable(spark, path, ddl, keys=["k"], order_by=F.col("t"), partition_by=["p"], mostly_new=True)

    def commit(number, *rows):
        before = set(glob.glob(f"{path}/data/*/*.parquet"))
        table.upsert(spark.createDataFrame([(k, t, {"t": str(t)}, p) for k, t, p in rows], ddl), number)
        gone = {f.split("/")[-2] for f in before - set(glob.glob(f"{path}/data/*/*.parquet"))}
        return gone, sorted((r.k, r.t, r.m["t"], r.p) for r in table.snapshot().collect())

    commit(1, ("a", 1, "x"), ("b", 1, "y"))
    gone, rows = commit(2, ("c", 1, "x"), ("d", 1, "z"))
    assert not gone and [r[0] for r in rows] == ["a", "b", "c", "d"]
    assert commit(2, ("c", 1, "x"), ("d", 1, "z")) == (set(), rows)  # delivered again
    gone, rows = commit(3, ("a", 2, "x"), ("b", 0, "y"), ("c", 1, "x"), ("e", 1, "x"), ("f", 1, "z"))
    assert "p=x" in gone and "p=z" not in gone
    assert rows == [("a", 2, "2", "x"), ("b", 1, "1", "y"), ("c", 1, "1", "x"), ("d", 1, "1", "z"),
                    ("e", 1, "1", "x"), ("f", 1, "1", "z")]


def test_stale_commits_count_as_retained_and_older_ones_raise(spark):
    import pytest

    from rivulet.operators.upsert import KeyedTable

    table = KeyedTable(spark, fresh_dir(), "k string, t int, batch int, p string", keys=["k"],
                       order_by=F.col("t"), partition_by=["p"], retain=2)
    for commit, t in enumerate((1, 5, 6, 2), 1):  # the last one is stale
        table.upsert(spark.createDataFrame([("a", t, commit, "x")], "k string, t int, batch int, p string"), commit)
    assert table.retained() == [4, 3]
    assert [r.t for r in table.versions().collect()] == [6]
    assert [r.t for r in table.snapshot_as_of(3).collect()] == [6]
    with pytest.raises(ValueError, match="retained"):
        table.snapshot_as_of(2)


def test_partitioned_writes_make_few_files(spark):
    import glob

    from rivulet.sinks.tables import write_partitioned

    rows = spark.range(4000).repartition(16).select("id", (F.col("id") % 10).alias("day"))
    write_partitioned(rows, path := fresh_dir() + "/t", ["day"])
    assert len(glob.glob(f"{path}/day=*/*.parquet")) <= 20


# Partition values made up for this test: quotes, backslashes, slashes, spaces and percent signs.
ODD_VALUES = ["a\\nb", "it's", 'say "x"', "a/b", " padded ", "50%+1", "back\\", "a=b", None]


def _odd_commits(spark, table, commits: int) -> None:
    for c in range(1, commits + 1):
        rows = [(f"{k}-{c % 2}", v, f"2024-03-0{c}T10:00:00.000000Z", c, "open", float(c)) for k, v in enumerate(ODD_VALUES)]
        table.upsert(spark.createDataFrame(rows, CHANGE_SCHEMA), c, overwrite=c == 1)


def test_odd_partition_values_keep_their_rows(spark):
    table = keyed.keyed_table(spark, fresh_dir(), catalog_table=f"odd_values_{os.getpid()}")
    _odd_commits(spark, table, 3)
    want = sorted((f"{k}-{half}", v or "", c) for k, v in enumerate(ODD_VALUES) for half, c in ((0, 2), (1, 3)))
    for rows in (table.snapshot(), spark.read.schema(table.schema).parquet(table.data_path)):
        assert sorted((r.id, r.creation_date or "", r.batch) for r in rows.collect()) == want


def test_erasure_leaves_no_file_with_an_erased_id(spark):
    table = keyed.keyed_table(spark, fresh_dir(), catalog_table=f"erased_{os.getpid()}")
    _odd_commits(spark, table, 3)
    before = {tuple(r) for r in table.snapshot().collect()}
    # Both ids of the first partitions go, one id of another, and one that isn't there.
    gone = {"0-0", "0-1", "1-0", "1-1", "5-0", "8-0", "8-1", "none"}
    ids = spark.createDataFrame([(i,) for i in sorted(gone)] + [(None,)], "id string")
    for commit in (4, 5):
        table.erase(ids, commit)
        assert {tuple(r) for r in table.snapshot().collect()} == {r for r in before if r[0] not in gone}
        files = spark.read.option("recursiveFileLookup", "true").schema("id string")
        for path in (table.data_path, table.versions_path):
            assert not gone & {r.id for r in files.parquet(path).collect()}
        assert not gone & {r.id for r in table.snapshot_as_of(3).collect()}
    assert table.retained() == [5, 4, 3]


def test_a_table_without_commits_is_empty(spark):
    table = keyed.load_commits(keyed.keyed_table(spark, fresh_dir(), catalog_table=f"no_commits_{os.getpid()}"),
                               spark.createDataFrame([], CHANGE_SCHEMA))
    keyed.erase_closed(table, 1)
    for rows in (table.snapshot(), table.versions(), table.snapshot_as_of(8), keyed.changes_since(table, 8)):
        assert rows.count() == 0


def test_the_log_is_compacted_by_jobs_that_open_the_table_anew(spark):
    path = fresh_dir()
    for c in range(1, 12):
        table = keyed.keyed_table(spark, path)
        table.upsert(spark.createDataFrame(
            [("1", "d", f"2024-03-{c + 10}T10:00:00.000000Z", c, "open", 1.0)], CHANGE_SCHEMA), c)
    assert table._raw_versions().count() < 11
    assert sorted(r.batch for r in table.versions().collect()) == [9, 10, 11]


def test_an_undone_commit_leaves_no_trace(spark):
    def row(i, day, hour, commit):
        return (i, day, f"2024-03-10T{hour:02}:00:00.000000Z", commit, f"by {commit}", 1.0)

    rows = [row("replaced", "d", 1, 1), row("replaced", "d", 5, 2),
            row("lost", "d", 1, 1), row("lost", "d", 9, 2), row("lost", "d", 4, 3),  # 3 lost against 2
            row("later", "d", 1, 1), row("later", "d", 3, 2), row("later", "d", 4, 3),
            row("alone", "e", 3, 2), row("other", "f", 3, 1), row("other", "f", 2, 3)]
    table = keyed.keyed_table(spark, fresh_dir(), catalog_table=f"undone_{os.getpid()}")
    changes = spark.createDataFrame(rows, CHANGE_SCHEMA)
    keyed.load_commits(table, changes)
    for _ in range(2):
        table.undo(2, changes)
        assert {r.id: r.batch for r in table.snapshot().collect()} == {"replaced": 1, "lost": 3, "later": 3, "other": 1}
        for commit in (1, 2):
            assert {r.id: r.batch for r in table.snapshot_as_of(commit).collect()} == dict.fromkeys(
                ["replaced", "lost", "later", "other"], 1)
        assert {r.id: r.batch for r in table.snapshot_as_of(3).collect()}["lost"] == 3
    table.upsert(spark.createDataFrame([row("alone", "e", 1, 4)], CHANGE_SCHEMA), 4)
    assert {r.id: r.batch for r in table.snapshot().collect()}["alone"] == 4
    with pytest.raises(ValueError):
        table.undo(2, changes)
