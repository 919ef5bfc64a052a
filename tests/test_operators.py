"""Operator-level tests: literal cases, brute-force equivalences and plan shape."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.functions.columns import classify, sanitize_names
from rivulet.functions.text import explode_tokens
from rivulet.functions.time import from_epoch_millis, parse_instant, parse_timestamp
from rivulet.operators import ordered
from rivulet.operators.aggregates import bag_intersect, bag_union, fill_with_mean, key_skew
from rivulet.operators.dedupe import latest_per_key
from rivulet.operators.joins import fits_broadcast, null_safe_join, salted_join
from rivulet.operators.windows import rolling_days, sessionize, top_n_per_group
from rivulet.plans.text import count_words, unique_characters


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_splits_on_single_spaces(spark):
    lines = spark.createDataFrame([("I am doing good",), ("a  b ",), ("",), (None,)], "value string")
    got = {r["word"]: r["count"] for r in count_words(lines).collect()}
    assert got == {"I": 1, "am": 1, "doing": 1, "good": 1, "a": 1, "b": 1, "": 3}


def test_word_count_order_is_count_then_word(spark):
    lines = spark.createDataFrame([("b a b c a",)], "value string")
    assert [r["word"] for r in count_words(lines).collect()] == ["a", "b", "c"]


def test_unique_characters_worked_example(spark):
    lines = spark.createDataFrame([("f", 1, "8777A7645B5566C3455")], "file string, line_no bigint, value string")
    got = sorted((r["pos"], r["ch"]) for r in unique_characters(lines).collect())
    assert [c for _, c in got] == ["8", "A", "B", "C", "3"]
    assert [p for p, _ in got] == [0, 4, 9, 14, 15]


def test_unique_characters_counts_code_points(spark):
    lines = spark.createDataFrame([("f", 1, "é😀é x")], "file string, line_no bigint, value string")
    got = sorted((r["pos"], r["ch"]) for r in unique_characters(lines).collect())
    assert got == [(1, "😀"), (3, " "), (4, "x")]


def test_impression_bands(spark):
    df = spark.createDataFrame([(2,), (3,), (10,), (11,), (None,), (0,)], "w int")
    bands = [(None, 2, "neutral"), (3, 10, "like")]
    got = [r[0] for r in df.select(classify(F.col("w"), bands, "favorite")).collect()]
    assert got == ["neutral", "like", "like", "favorite", "favorite", "neutral"]


def test_epoch_millis_keeps_24_hour_clock(spark):
    df = spark.createDataFrame([(1704116730789,), (1704069000000,)], "ms bigint")
    got = [r[0] for r in df.select(from_epoch_millis(F.col("ms"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 13, 45, 30, 789000), dt.datetime(2024, 1, 1, 0, 30)]


def test_sensor_time_parses_exactly_or_gives_null(spark):
    df = spark.createDataFrame([("2024-03-05 07:04:09",), (" 2024 - 03 -  5  7:  4: 09",), (None,),
                                ("2024-03-05T07:04:09",)], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 3, 5, 7, 4, 9), None, None, None]


def test_iso_instants_apply_offsets(spark):
    df = spark.createDataFrame([("2024-03-01T19:27:44+05:45",), ("2024-03-01T19:27:44.5",)], "t string")
    got = [r[0] for r in df.select(parse_instant(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 3, 1, 13, 42, 44), dt.datetime(2024, 3, 1, 19, 27, 44, 500000)]


def test_sanitize_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, a_b int")
    with pytest.raises(ValueError):
        sanitize_names(df)
    assert sanitize_names(spark.createDataFrame([(1,)], "`x.y` int")).columns == ["x_y"]


def test_null_safe_join_worked_example(spark):
    left = spark.createDataFrame([(1, "foo"), (2, None)], "id int, value string")
    right = spark.createDataFrame([("bar",), (None,)], "value string").withColumnRenamed("value", "rv")
    safe = null_safe_join(left, right, ["value"], ["rv"]).collect()
    assert [tuple(r) for r in safe] == [(2, None, None)]
    plain = left.join(right, left["value"] == right["rv"]).collect()
    assert plain == []


def test_bag_operations(spark):
    words = [("x", True)] * 3 + [("y", True), ("x", False), ("z", False), ("z", False)]
    df, first = spark.createDataFrame(words, "word string, first boolean"), F.col("first")
    assert {tuple(r) for r in bag_intersect(df, ["word"], first).collect()} == {("x", 1)}
    assert {tuple(r) for r in bag_union(df, ["word"], first).collect()} == {("x", 3), ("y", 1), ("z", 2)}


def test_fill_with_mean_broadcasts_one_row(spark):
    df = spark.createDataFrame([(1, 2), (None, 4), (3, None)], "a int, b int")
    got = sorted(tuple(r) for r in fill_with_mean(df, ["a", "b"]).collect())
    assert got == [(1.0, 2.0), (2.0, 4.0), (3.0, 3.0)]


def test_key_skew_counts_null_keys_in_total(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    got = [tuple(r) for r in key_skew(df, F.col("k"), 10).collect()]
    assert got == [(1, "a", 2, 0.5), (2, "b", 1, 0.25)]


def test_latest_per_key_breaks_ties_left_to_right(spark):
    df = spark.createDataFrame([("k", 1, "a", 1.0), ("k", 1, "b", 0.5), ("k", None, "z", 9.0)],
                               "id string, t int, s string, amt double")
    got = latest_per_key(df, ["id"], ["t", "s"]).collect()
    assert [tuple(r) for r in got] == [("k", 1, "b", 0.5)]


def _random_groups(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; one group is null.
        g = "hot" if rnd.random() < 0.35 else rnd.choice(["a", "b", "c", None])
        v = None if rnd.random() < 0.1 else Decimal(rnd.randint(0, 50)) / 4
        rows.append((g, i, rnd.randint(0, 200), v))
    return spark.createDataFrame(rows, "g string, id int, t int, v decimal(12,2)")


@pytest.mark.parametrize("chunks", [1, 3, 7])
def test_chunked_prefix_sums_equal_window(spark, chunks):
    df = _random_groups(spark)
    w = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum(F.coalesce("v", F.lit(0))).over(w).alias("s"),
                     F.count(F.lit(1)).over(w).alias("n"))
    got = ordered.prefix_sums(df, ["g"], ["t", "id"], {"s": F.col("v"), "n": F.lit(1)}, chunks)
    assert got.select("id", "s", "n").exceptAll(want).count() == 0
    assert got.count() == df.count()


@pytest.mark.parametrize("chunks", [2, 7])
def test_chunked_neighbors_equal_lag_and_lead(spark, chunks):
    df = _random_groups(spark)
    w = Window.partitionBy("g").orderBy("t", "id")
    want = df.select("id", F.lag("v", 1).over(w), F.lag("v", 2).over(w), F.lead("v", 1).over(w))
    got = ordered.neighbors(df, ["g"], ["t", "id"], ["v"], back=2, ahead=1, chunks=chunks)
    assert got.select("id", "_prev1_v", "_prev2_v", "_next1_v").exceptAll(want).count() == 0
    assert got.count() == df.count()


def test_chunked_ranks_equal_rank_and_dense_rank(spark):
    df = _random_groups(spark)
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first())
    want = df.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"))
    r = ordered.ranks(df, ["g"], "v", out="r", chunks=5).select("id", "r")
    d = ordered.ranks(df, ["g"], "v", out="d", dense=True, chunks=5).select("id", "d")
    got = r.join(d, "id")
    assert got.exceptAll(want).count() == 0 and got.count() == df.count()


def test_chunks_split_a_hot_group(spark):
    df = _random_groups(spark)
    chunked = ordered._chunked(df, ["g"], ["t", "id"], 8)
    hot_chunks = chunked.filter(F.col("g") == "hot").select("_chunk").distinct().count()
    assert hot_chunks > 1


def test_sessionize_gap_is_exclusive(spark):
    base = dt.datetime(2024, 3, 1, 12, 0)
    rows = [("u", base), ("u", base + dt.timedelta(minutes=30)),
            ("u", base + dt.timedelta(minutes=61)), ("v", base)]
    df = spark.createDataFrame(rows, "userid string, ts timestamp")
    got = sorted((r["userid"], r["ts"], r["session_no"]) for r in sessionize(df, "userid", "ts", 1800).collect())
    assert [s for *_, s in got] == [1, 1, 2, 1]


def test_rolling_days_spans_eight_calendar_days(spark):
    days = [dt.date(2024, 3, d) for d in (1, 2, 8, 9, 10)]
    df = spark.createDataFrame([(d, 1) for d in days], "d date, amt int")
    got = {r["d"]: r["rolling"] for r in rolling_days(df, "amt", "d", preceding=7).collect()}
    assert got[dt.date(2024, 3, 8)] == 3
    assert got[dt.date(2024, 3, 9)] == 3
    assert got[dt.date(2024, 3, 10)] == 3


def test_top_n_plans_a_partial_group_limit(spark):
    df = _random_groups(spark)
    top = top_n_per_group(df, ["g"], [("v", False), "id"], 3)
    assert "WindowGroupLimit" in plan_text(top)
    assert top.filter(F.col("g") == "hot").count() == 3


@pytest.fixture
def shuffle_joins(spark):
    """Force shuffle joins without partition coalescing for the test's duration."""
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_salted_join_equals_plain_join_and_spreads_hot_key(spark, shuffle_joins):
    rnd = random.Random(3)
    facts = spark.createDataFrame(
        [(i, "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}") for i in range(4000)]
        + [(5000, None)], "rid int, key string")
    dims = spark.createDataFrame([(f"k{i}", i) for i in range(25)] + [("hot", -1)], "key2 string, attr int")
    plain = facts.join(dims, facts["key"] == dims["key2"]).select("rid", "attr")
    salted = salted_join(facts, dims, "key", "key2", spread_by=["rid"], salts=8)
    assert salted.select("rid", "attr").exceptAll(plain).count() == 0
    assert salted.count() == plain.count()
    tasks = (salted.filter(F.col("key") == "hot").select(F.spark_partition_id().alias("p"))
             .distinct().count())
    assert tasks > 1


def test_fits_broadcast_is_a_bounded_check(spark):
    assert fits_broadcast(spark.range(10), max_rows=10)
    assert not fits_broadcast(spark.range(11), max_rows=10)
    wide = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("s"))
    assert not fits_broadcast(wide, max_rows=10, max_bytes=5000)


def test_tokens_with_positions(spark):
    lines = spark.createDataFrame([("f", 1, "x  y")], "file string, line_no bigint, value string")
    got = [tuple(r) for r in explode_tokens(lines, "value", "word", keep=("file",), with_pos=True).collect()]
    assert got == [("f", 0, "x"), ("f", 1, ""), ("f", 2, "y")]


def test_distribution_helpers(spark):
    import pyarrow.compute as pc

    from rivulet.operators.distribution import cut_lineage, map_batches, materialize, redistribute

    df = spark.range(100)

    def factory():
        offset = 1000            # opened once per task, on the executor
        return lambda batch: batch.set_column(0, "id", pc.add(batch.column(0), offset))

    assert map_batches(df, factory, "id long").agg(F.min("id")).first()[0] == 1000
    assert redistribute(df, 5).rdd.getNumPartitions() == 5
    assert redistribute(df.repartition(4), 2, shuffle=False).rdd.getNumPartitions() == 2
    cached = materialize(df)
    assert cached.count() == 100 and cached.storageLevel.useDisk
    cached.unpersist()
    assert cut_lineage(df.filter("id % 2 = 0")).count() == 50


def test_prefix_sums_can_reuse_neighbor_chunks(spark):
    df = _random_groups(spark)
    w = Window.partitionBy("g").orderBy("t", "id")
    nb = ordered.neighbors(df, ["g"], ["t", "id"], ["t"], back=1, chunks=5, keep_chunks=True)
    flagged = nb.withColumn("f", F.when(F.col("_prev1_t").isNull() | (F.col("t") - F.col("_prev1_t") > 3), 1).otherwise(0))
    got = ordered.prefix_sums(flagged, ["g"], ["t", "id"], {"s": F.col("f")}, chunked=True)
    prev = F.lag("t").over(w)
    want = (df.withColumn("f", F.when(prev.isNull() | (F.col("t") - prev > 3), 1).otherwise(0))
            .withColumn("s", F.sum("f").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    assert got.select("id", "s").exceptAll(want.select("id", "s")).count() == 0


def test_plain_window_operators_agree_with_chunked_forms(spark):
    from rivulet.operators import windows

    df = _random_groups(spark)
    order = ["t", "id"]
    nb = ordered.neighbors(df, ["g"], order, ["v"], back=2, ahead=1, chunks=4)
    ps = ordered.prefix_sums(df, ["g"], order, {"s": F.col("v"), "n": F.lit(1)}, chunks=4)
    w = windows.shift(windows.shift(df, "v", ["g"], order, -1, "p1"), "v", ["g"], order, 1, "n1")
    assert w.select("id", "p1", "n1").exceptAll(
        nb.select("id", "_prev1_v", "_next1_v")).count() == 0
    run = windows.running(df, "v", ["g"], order, "sum", "s")
    assert (run.select("id", F.coalesce("s", F.lit(0)).alias("s"))
            .exceptAll(ps.select("id", "s")).count() == 0)
    mov = windows.moving(df, "v", ["g"], order, 2, "sum", "m")
    three = nb.select("id", (F.coalesce("v", F.lit(0)) + F.coalesce("_prev1_v", F.lit(0))
                             + F.coalesce("_prev2_v", F.lit(0))).alias("m"))
    assert mov.select("id", F.coalesce("m", F.lit(0)).alias("m")).exceptAll(three).count() == 0
    ranked = windows.rank_rows(df, ["g"], ["v"], "r")
    assert ranked.select("id", "r").exceptAll(
        ordered.ranks(df, ["g"], "v", out="r", chunks=4).select("id", "r")).count() == 0
    fl = windows.first_last(df, "id", ["g"], order)
    firsts = {r["g"]: r["first_id"] for r in fl.select("g", "first_id").distinct().collect()}
    assert firsts == {r["g"]: r["id"] for r in
                      ordered.row_numbers(df, ["g"], order, chunks=4)
                      .filter(F.col("row_num") == 1).collect()}


def test_weekly_retention_counts_cohorts(spark):
    from rivulet.operators.windows import retention

    rows = [("u1", 0), ("u1", 1), ("u1", 1), ("u2", 1), ("u2", 3), ("u3", None)]
    df = spark.createDataFrame(rows, "user string, week int")
    got = sorted(tuple(r) for r in retention(df, "user", F.col("week")).collect())
    assert got == [(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 2, 1)]


def test_salted_join_refuses_joins_that_would_repeat_rows(spark):
    import pytest

    for how in ("right", "full_outer"):
        with pytest.raises(ValueError):
            salted_join(spark.range(3).toDF("a"), spark.range(3).toDF("b"), "a", "b", ["a"], hot=[1], how=how)


def test_bad_times_are_null(spark):
    from rivulet.functions.time import from_epoch_millis, parse_instant

    row = spark.sql("select 1709251200000000000L as ns, 1709251200000L as ms, '12:30' as t, "
                    "'2024-03-01T00:00:00Z' as ok").select(
        from_epoch_millis(F.col("ns")), from_epoch_millis(F.col("ms")).cast("long"),
        parse_instant(F.col("t")), parse_instant(F.col("ok")).cast("long")).first()
    assert tuple(row) == (None, 1709251200, None, 1709251200)
