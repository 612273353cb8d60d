"""Physical plans: what runs where, and what is read."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest

from changeflow.operators import bronze
from changeflow.plans import feed_jobs
from changeflow.sources.feed import read_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wide_feed(spark, small):
    folder = tempfile.mkdtemp(prefix="changeflow-wide-")
    spark.read.parquet(os.path.join(small, "feed_messages.parquet")).repartition(16).write.mode(
        "overwrite"
    ).parquet(folder)
    return read_feed(spark, folder)


def test_bronze_is_one_stage_reading_two_columns(wide_feed):
    plan = _plan(bronze.to_bronze(bronze.of_topic(wide_feed, "shopdb.public.customers"), "wrapped"))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "ReadSchema: struct<value:binary,topic:string>" in scan
    assert "EqualTo(topic,shopdb.public.customers)" in scan


def test_top_k_limits_rows_before_the_shuffle(spark, small):
    plan = _plan(feed_jobs.hot_keys_top_k(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan
