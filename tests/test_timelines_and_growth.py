"""State timelines against a plain walk through the samples, and weekly growth from summaries."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from rivulet.operators.ordered import carry_maps_forward
from rivulet.plans import growth, telemetry
from rivulet.schemas import ENVELOPE

DAY = dt.datetime(2024, 3, 4)


def walked(samples) -> list:
    """(vid, minute, samples, state) by walking through the samples in order."""
    rows, states = {}, {}
    for s in sorted(samples, key=lambda s: (s["sample_time"], s["offset"], s["partition"], s["pos"])):
        state = states.setdefault(s["vid"], {})
        state[s["signal"]] = s["value"]
        minute = s["sample_time"].replace(second=0, microsecond=0)
        n = rows.get((s["vid"], minute), (0, None))[0]
        rows[s["vid"], minute] = (n + 1, dict(state))
    return sorted((*k, *v) for k, v in rows.items())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_timeline_equals_a_walk_through_the_samples(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    samples = telemetry.telemetry_signal_samples(spark, path).where(
        "vid is not null and sample_time is not null").collect()
    got = telemetry.vehicle_state_timeline(spark, path).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == walked(samples)


@pytest.mark.parametrize("chunks", [1, 7])
def test_values_are_carried_over_chunk_borders(spark, chunks):
    """One group over all chunks; null values replace, null and empty maps set nothing."""
    sets = [{"a": "0"}, {"b": None}, None, {}, {"a": None, "c": ""}, *[{f"k{i % 3}": str(i)} for i in range(40)], {"b": "x"}]
    df = spark.createDataFrame([("g", i, s) for i, s in enumerate(sets)] + [("h", 0, {"a": "h"})],
                               "g string, i int, sets map<string, string>")
    got = {(r.g, r.i): r.now for r in carry_maps_forward(df, ["g"], "i", "sets", "now", chunks).collect()}
    want, state = {("h", 0): {"a": "h"}}, {}
    for i, s in enumerate(sets):
        state = {**state, **(s or {})}
        want["g", i] = state
    assert got == want


def test_growth_from_summaries_of_several_loads(spark):
    """Loads in any order and repeated, an empty userid, and a week without viewers."""
    weeks = {0: ["a", "b", ""], 1: ["a", "c"], 3: ["a", "", "d"], 4: ["d", "b"]}
    rows = [(u, DAY + dt.timedelta(weeks=w, hours=5)) for w, users in weeks.items() for u in users]
    folder = tempfile.mkdtemp(prefix="rivulet-test-") + "/weeks"
    for load in (rows[5:], rows[:6], rows[2:3], []):
        growth.add_to_summaries(spark.createDataFrame(load, "userid string, event_time timestamp"), folder)
    stored = growth.read_summaries(spark, folder)
    assert stored.count() == len(weeks)
    got = [tuple(r) for r in growth.weekly_growth(stored).orderBy("week").collect()]
    assert got == [(DAY.date() + dt.timedelta(weeks=w), *n) for w, n in
                   {0: (3, 3, 0, 0), 1: (2, 1, 1, 0), 3: (3, 1, 0, 2), 4: (2, 0, 1, 1)}.items()]


def test_growth_reads_a_topic_of_several_files(spark):
    """The viewers are made up for the test."""
    root = tempfile.mkdtemp(prefix="rivulet-test-")
    rows = [(None, json.dumps({"userid": u, "lastactive": "2024-03-05T10:00:00Z"}).encode(), "viewing", 0, i, DAY)
            for i, u in enumerate("abc")]
    spark.createDataFrame(rows, ENVELOPE).repartition(3).write.parquet(f"{root}/viewing_records.parquet")
    assert [tuple(r) for r in growth.viewing_weekly_growth(spark, root).collect()] == [(DAY.date(), 3, 3, 0, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_growth_matches_reference_sql(spark, data_root, compare, folder):
    path = os.path.join(data_root, folder)
    compare(growth.viewing_weekly_growth(spark, path), growth.VIEWING_WEEKLY_GROWTH_SQL, path)
