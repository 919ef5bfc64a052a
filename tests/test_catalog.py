"""The field catalogue against a walk through the same payloads with Python's json."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from rivulet.plans.catalog import TOPICS, catalogue, topic_schema_catalog
from rivulet.schemas import ENVELOPE

WHEN = dt.datetime(2024, 3, 5, 12)


def kind(value) -> str:
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return names.get(type(value)) or ("integer" if value == int(value) else "fraction")


def fields(value, path=""):
    items = value.items() if isinstance(value, dict) else (("*", v) for v in value) if isinstance(value, list) else ()
    for name, below in items:
        yield f"{path}/{name}", kind(below)
        yield from fields(below, f"{path}/{name}")


def brute_force(rows) -> set:
    found = {}
    for topic, value, when in {(r["topic"], r["partition"], r["offset"]): (r["topic"], r["value"], r["timestamp"])
                               for r in rows}.values():
        try:
            payload = json.loads(value)
        except (TypeError, ValueError):
            continue
        for f in set(fields(payload)) if isinstance(payload, dict) else ():
            found.setdefault((topic, *f), []).append(when)
    return {(*k, len(v), min(v), max(v)) for k, v in found.items()}


# Payloads made up for the test.
PAYLOADS = ['{}', '{"a": 1, "b": {"c": [], "d": {}}}', '{"a": 1.0, "b": {"c": [1, "x", null, [true, {"e": 2.5}]]}}',
            '{"a": 1e3, "b": 15e-1}', '{"a": 0.5, "a b/c.d": "7"}', '{"": {"": null}}', '{"cut": ', '[{"a": 1}]', '"a"',
            '7', '', '{"big": 123456789012345678901234567890, "neg": -3, "é": "{[{["}', '{"b": {"d": {}, "c": []}, "a": 1}',
            '{"deep": ' + '[' * 60 + '1' + ']' * 60 + '}', None]


def test_payloads_of_every_form(spark):
    rows = [(None, None if v is None else v.encode(), "t", 0, k, WHEN + dt.timedelta(hours=k))
            for k, v in enumerate(PAYLOADS)]
    recs = spark.createDataFrame(rows + rows[:4], ENVELOPE)
    got = [tuple(r) for r in catalogue(recs).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(recs.collect())


def test_payloads_with_broken_characters(spark):
    """Bytes made up for the test: one payload cut inside a character, one whole object with a stray byte."""
    rows = [(None, v, "t", 0, k, WHEN) for k, v in enumerate([b'{"cut": "\xc3', b'{"a": "\xff"}'])]
    got = [tuple(r) for r in catalogue(spark.createDataFrame(rows, ENVELOPE)).collect()]
    assert got == [("t", "/a", "string", 1, WHEN, WHEN)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topics(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = [r for t in TOPICS for r in spark.read.parquet(f"{path}/{t}.parquet").collect()]
    got = [tuple(r) for r in topic_schema_catalog(spark, path).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_no_records(spark):
    assert catalogue(spark.createDataFrame([], ENVELOPE)).count() == 0
