"""Jobs whose result SQL cannot state exactly: approximate answers within
their stated error, round trips and table descriptions."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sql_comparison import duck_views, rows_of_sql, same_rows

from rivulet.plans import person, telemetry, viewing


def test_distinct_viewers_within_error(spark, sf01):
    con = duck_views(sf01)
    exact = dict(rows_of_sql(con, viewing.VIEWING_DISTINCT_USERS_EXACT_SQL))
    approx = {r["channelid"]: r["approx_viewers"]
              for r in viewing.viewing_distinct_users_approx(spark, sf01).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[c] - exact[c]) / exact[c] for c in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_speed_percentiles_are_sample_values_within_rank_error(spark, sf01):
    samples = telemetry._located_samples(spark, sf01)
    speeds = {}
    num = F.expr("try_cast(value as double)")
    for r in (samples.filter((F.col("signal") == telemetry.SPEED_SIGNAL)
                             & F.col("data_type").isin("DOUBLE", "INT32"))
              .select("vid", num.alias("x")).collect()):
        if r["x"] is not None and r["x"] == r["x"] and abs(r["x"]) != float("inf"):
            speeds.setdefault(r["vid"], []).append(r["x"])
    got = {r["vid"]: r for r in telemetry.telemetry_speed_percentiles_approx(spark, sf01).collect()}
    assert set(got) == set(speeds)
    for vid, xs in speeds.items():
        xs.sort()
        n = len(xs)
        row = got[vid]
        assert row["samples"] == n
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"])):
            assert v in xs
            lo, hi = xs.index(v), n - 1 - xs[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= max(
                0.01 * n, 1)


def test_keyed_person_messages(spark, sf01):
    con = duck_views(sf01)
    want = rows_of_sql(con, person.PERSON_JSON_TO_AVRO_SQL.replace(
        "SELECT decode(value) AS v FROM person_records",
        'SELECT DISTINCT "partition", "offset", decode(value) AS v FROM person_records'))
    want = [w for w in want if w[0] is not None]
    got = person.person_publish_keyed(spark, sf01).collect()
    assert len(got) == len(want)
    fields = person.PERSON_FIELDS
    by_id = {}
    for w in want:
        by_id.setdefault(w[0], []).append({k: v for k, v in zip(fields, w) if v is not None})
    for r in got:
        msg = json.loads(r["value"])
        assert r["key"] == str(msg["id"]) and r["partition"] == msg["id"] % 3
        assert msg in by_id[msg["id"]]


def test_telemetry_upsert_table(spark, sf01):
    table = telemetry.vehicle_telemetry_upsert(spark, sf01)
    assert table.columns == telemetry.UPSERT_COLUMNS
    keys = table.select("VID", "partition", "offset", "collectionEventTime_ts", "tenantID",
                        "campaignName", "eventId")
    same_rows([tuple(r) for r in keys.collect()],
              rows_of_sql(duck_views(sf01), telemetry.TELEMETRY_TABLE_KEYS_SQL))
    parts = table.filter(F.col("collectionEventTime_ts").isNotNull()).select(
        (F.col("year") == F.year("collectionEventTime_ts"))
        & (F.col("hour") == F.hour("collectionEventTime_ts"))
        & (F.col("kafka_topic") == "vehicle-telemetry")
        & (F.col("VID") == F.col("dimensions")["TestVehicle.virtualId"]))
    assert all(r[0] for r in parts.collect())


def test_salted_join_spreads_the_hottest_vehicle(spark, sf01):
    # Small test data would otherwise be merged into one partition by adaptive
    # coalescing, which never merges the large partitions a hot key makes.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        joined = telemetry.telemetry_salted_join(spark, sf01)
        hottest = joined.groupBy("vid").count().orderBy(F.col("count").desc()).first()["vid"]
        tasks = (joined.select("vid", F.spark_partition_id().alias("task"))
                 .filter(F.col("vid") == hottest).select("task").distinct().count())
    finally:
        spark.conf.set(key, "true")
    assert tasks > 1
