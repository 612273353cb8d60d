"""Tables with a key and fields of their own: capture, encoding and ingestion."""

from __future__ import annotations

import json
from datetime import datetime

from changeflow import ingest
from changeflow.sources.feed import read_feed
from changeflow.streaming import lake
from changeflow.operators.changes import field_changes

FIELDS = ["sku", "title", "changed"]
NOON = datetime(2024, 1, 1, 12)


def test_fields_compare_numbers_by_value(spark):
    before = '{"a":1.0E7,"b":[{"n":1.50}],"c":9007199254740993,"d":"1.0","e":-0.0,"f":1e-30}'
    after = '{"a":10000000,"b":[{"n":1.5}],"c":9007199254740992,"d":"1.00","e":0,"f":0}'
    rows = spark.createDataFrame([("t", "u", before, after)], "topic string, op string, before_json string, after_json string")
    assert {r.field for r in field_changes(rows, "t").collect()} == {"c", "d", "f"}


def test_ingests_topics_into_a_lake_and_resumes(spark, small, tmp_path):
    feed = read_feed(spark, f"{small}/feed_messages.parquet").where("topic != 'shopdb.billing.payments'")
    topics = ",".join(r.topic for r in feed.select("topic").distinct().collect())
    for half in (0, 1):
        feed.where(f"offset % 2 = {half}").write.mode("append").parquet(f"{tmp_path}/in")
        ingest.main([f"{tmp_path}/lake", f"{tmp_path}/progress", "--lake", "--once", "--topic", topics, "--files", f"{tmp_path}/in"])
    held = lake.contents(spark, f"{tmp_path}/lake", feed).collect()
    assert sum(r.bronze_rows + r.rejects + r.tombstones for r in held) == feed.count()
    assert sum(r.live_ids for r in held) == lake.read_state(spark, f"{tmp_path}/lake").count() > 0
