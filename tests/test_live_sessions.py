"""Sessions and clean topics kept up to date from arrivals made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from rivulet.plans import live_sessions
from rivulet.plans.viewing import sessions

START = dt.datetime(2024, 3, 4)
EVENT = "partition int, offset bigint, userid string, event_time timestamp"


def at_once(spark, rows) -> set:
    found = sessions(spark.createDataFrame(sorted(set(rows)), EVENT)).drop("session_no")
    return {tuple(r) for r in found.select("userid", "session_start", "session_end", "events").collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_repeats_of_arrivals_do_not_matter(spark, seed):
    """Few users with events 0 to 90 minutes apart, in random order, some more than once; the
    second load is delivered twice, as after a failure, and the last one is empty."""
    dice = random.Random(seed)
    rows = [(0, k, dice.choice(["a", "b", ""]), START + dt.timedelta(minutes=15 * dice.randrange(200))) for k in range(150)]
    arrivals = rows + rows[:40]
    dice.shuffle(arrivals)
    folder = tempfile.mkdtemp(prefix="rivulet-test-")
    loads = [arrivals[k::3] for k in range(3)] + [[]]
    for load in (0, 1, 1, 2, 3):
        live_sessions.add_events(spark.createDataFrame(loads[load], EVENT), folder, load)
        so_far = [r for part in loads[:load + 1] for r in part]
        got = [tuple(r) for r in live_sessions.read_sessions(spark, folder).collect()]
        assert len(got) == len(set(got)) and set(got) == at_once(spark, so_far)


def test_a_late_event_joins_two_sessions(spark):
    folder, minutes = tempfile.mkdtemp(prefix="rivulet-test-"), [0, 60, 30]
    for load, m in enumerate(minutes):
        live_sessions.add_events(spark.createDataFrame([(0, load, "u", START + dt.timedelta(minutes=m))], EVENT), folder, load)
    assert [tuple(r) for r in live_sessions.read_sessions(spark, folder).collect()] == [
        ("u", START, START + dt.timedelta(minutes=60), 3)]
