"""Ingestion of all topics, with stops and restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changeflow.operators import bronze
from changeflow.plans import feed_jobs
from changeflow.plans.common import drain
from changeflow.sources.feed import read_feed, read_feed_stream
from changeflow.streaming import lake
from tests import brute


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_of_each_topic(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    feed = brute.load(base, "feed_messages")
    live = Counter(topic for topic, _ in brute.current_state(brute.feed_changes(feed)))
    want = {}
    for topic, n in brute.outcome_counts(feed).items():
        rejects = sum(n[reason] for reason in bronze.REJECT_REASONS)
        assert n["kept"] + rejects + n["tombstone"] == n["records"]
        want[topic] = (n["kept"], rejects, n["tombstone"])
    got = {r.topic: tuple(r)[1:] for r in feed_jobs.feed_to_lake(spark, base).collect()}
    assert {topic: row[:3] for topic, row in got.items()} == want
    open_keys = Counter(topic for topic, _ in brute.CONFLICTED)
    assert all(abs(row[3] - live[topic]) <= open_keys[topic] for topic, row in got.items())


def test_nothing_is_lost_or_repeated_by_stops(spark, small):
    root = tempfile.mkdtemp(prefix="changeflow-lake-")
    feed = read_feed(spark, os.path.join(small, "feed_messages.parquet"))
    ingest = lambda: drain(lake.ingest_records(read_feed_stream(spark, f"{root}/in", 1), f"{root}/lake", f"{root}/progress", True))
    follow = lambda: drain(lake.follow_state(spark, f"{root}/lake", f"{root}/progress", True))

    feed.where("offset % 2 = 0").repartition(2).write.parquet(f"{root}/in")
    ingest()
    follow()
    feed.where("offset % 2 = 1").repartition(2).write.mode("append").parquet(f"{root}/in")
    ingest()  # stopped before the state took this part
    held = lake.contents(spark, f"{root}/lake", feed).agg(F.sum(F.expr("bronze_rows + rejects + tombstones"))).first()[0]
    assert held == feed.count()
    ingest()
    follow()
    follow()
    rows = lambda df: Counter(map(tuple, df.collect()))
    assert rows(lake.read_bronze(spark, f"{root}/lake")) == rows(bronze.multi_table(feed))
    assert rows(lake.read_quarantine(spark, f"{root}/lake")) == rows(bronze.rejects(feed, "auto"))
    assert rows(lake.read_state(spark, f"{root}/lake").select("topic", "id", "lsn")) == rows(
        feed_jobs.current_state_all_topics(spark, small).select("topic", "id", "lsn")
    )
    with pytest.raises(RuntimeError, match="is new"):
        lake.ingest_records(read_feed_stream(spark, f"{root}/in"), f"{root}/lake", f"{root}/other", True)
    with pytest.raises(RuntimeError, match="is new"):
        lake.follow_state(spark, f"{root}/lake", f"{root}/other", True)
