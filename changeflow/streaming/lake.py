"""Ingest every topic of a feed into a lake: histories, quarantine, current state.

A lake is a folder. ``records`` holds each record once, under ``place=bronze`` or
``place=quarantine`` and its topic; ``state`` is the keyed table of current rows.
Two streams fill it. The first parses records and hands all of them to one file
sink, which commits a micro-batch whole or not at all, so a stop can't fall between
histories and quarantine. The second follows what the first has committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.envelope import classify
from changeflow.operators import state_table
from changeflow.operators.bronze import REJECT_REASONS
from changeflow.operators.changes import change_rows
from changeflow.schemas import BRONZE_COLUMNS
from changeflow.streaming.sinks import COMMIT_INTERVAL, guard_output, write_files

KEYS = ("topic", "id")
_REJECT_COLUMNS = ["partition", "offset", "value", "reason"]
_RECORDS = (
    "id bigint, before_json string, after_json string, source_json string, op string, ts_ms bigint, ts_us bigint, "
    "ts_ns bigint, `partition` int, `offset` bigint, value binary, reason string, place string, topic string"
)


def placed(feed: DataFrame) -> DataFrame:
    """Each record that isn't a tombstone with its ``place``: the parsed change for
    ``bronze``; where it was, its value and the reason for ``quarantine``."""
    rows = classify(feed, "auto").where("outcome != 'tombstone'")
    rejected = F.col("outcome").isin(*REJECT_REASONS)
    rows = rows.withColumn("reason", F.when(rejected, F.col("outcome")))
    return rows.select(
        *[F.when(~rejected, F.col(c)).alias(c) for c in BRONZE_COLUMNS],
        *[F.when(rejected, F.col(c)).alias(c) for c in _REJECT_COLUMNS],
        F.when(rejected, "quarantine").otherwise("bronze").alias("place"), "topic",
    )


def ingest_records(feed: DataFrame, lake: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write the records of a feed stream to the lake."""
    return write_files(
        placed(feed), f"{lake}/records", f"{checkpoint}/records", partition_by=["place", "topic"], available_now=available_now
    )


def follow_state(spark: SparkSession, lake: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the state up to date with the lake's histories. Of changes with one topic
    and lsn the first counts. A batch repeated after a stop changes nothing, as
    reading takes the greatest lsn of each key."""
    folder, progress = f"{lake}/state", f"{checkpoint}/state"
    guard_output(spark, folder, progress)
    history = spark.readStream.schema(_RECORDS).parquet(f"{lake}/records").where("place = 'bronze'")
    changes = change_rows(history).select(*KEYS, "lsn", *state_table.VALUES).dropDuplicates(["topic", "lsn"])
    writer = changes.writeStream.option("checkpointLocation", progress).foreachBatch(
        lambda batch, number: state_table.write_batch(batch, folder, number, KEYS, partition_by=("topic",))
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=COMMIT_INTERVAL)).start()


def _records(spark: SparkSession, lake: str, place: str) -> DataFrame:
    return spark.read.schema(_RECORDS).parquet(f"{lake}/records").where(F.col("place") == place)


def read_bronze(spark: SparkSession, lake: str) -> DataFrame:
    """The histories of all topics; a filter on ``topic`` reads only that topic's files."""
    return _records(spark, lake, "bronze").select("topic", *BRONZE_COLUMNS)


def read_quarantine(spark: SparkSession, lake: str) -> DataFrame:
    """Records that couldn't be ingested, and why."""
    return _records(spark, lake, "quarantine").select("topic", *_REJECT_COLUMNS)


def read_state(spark: SparkSession, lake: str) -> DataFrame:
    """The current rows of every topic."""
    return state_table.read_live(spark, f"{lake}/state", KEYS)


def contents(spark: SparkSession, lake: str, feed: DataFrame) -> DataFrame:
    """Per topic of ``feed``, how many rows history, quarantine and state hold, and how
    many of the feed's records have no value. The first two and the last add up to the
    topic's records once everything is ingested."""
    count = lambda rows, name: rows.groupBy("topic").agg(F.count("*").alias(name))
    out = feed.groupBy("topic").agg(F.count_if(F.col("value").isNull()).alias("tombstones"))
    for rows, name in (
        (read_bronze(spark, lake), "bronze_rows"), (read_quarantine(spark, lake), "rejects"), (read_state(spark, lake), "live_ids")
    ):
        out = out.join(count(rows, name), "topic", "left")
    names = ["bronze_rows", "rejects", "tombstones", "live_ids"]
    return out.select("topic", *[F.coalesce(name, F.lit(0)).alias(name) for name in names])
