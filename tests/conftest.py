"""Shared fixtures: a local Spark session, DuckDB views over a scale folder,
and a multiset comparison of Spark results with reference SQL."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from sql_comparison import duck_views, rows_of_spark, rows_of_sql, same_rows

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from rivulet.session import build_session

    s = build_session("local[4]", app_name="rivulet-tests", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getConf().get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture
def compare(spark):
    def check(df, sql, folder):
        con = duck_views(folder)
        same_rows(rows_of_spark(df), rows_of_sql(con, sql))
    return check
