"""Jobs over the raw change feed: ingestion, inspection, audits, analytics.

Each job takes a session and the folder holding the tables and returns a
``DataFrame``. Stream-shaped jobs really run as Structured Streaming
queries (file source, checkpointed sink, drained with ``availableNow``)
into a fresh folder under the shared work folder and return what the sink
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from changeflow.operators import bronze, changes, feed_audit, messages
from changeflow.operators.bronze import of_topic
from changeflow.plans.common import CUSTOMER_TOPIC, drain, feed, feed_stream, run_folders
from changeflow.schemas import BRONZE, BRONZE_COLUMNS
from changeflow.streaming import jobs, lake

BY_TOPIC = StructType([*BRONZE, StructField("topic", StringType())])


def bronze_ingest(spark: SparkSession, base: str, topic: str = CUSTOMER_TOPIC) -> DataFrame:
    """Stream one topic from the start into a Parquet bronze folder."""
    out, ckpt = run_folders(spark, "bronze")
    drain(jobs.bronze_to_parquet(feed_stream(spark, base), out, ckpt, topic, "wrapped", True))
    return spark.read.parquet(out).select(*BRONZE_COLUMNS)


def bronze_rejects(spark: SparkSession, base: str, topic: str = CUSTOMER_TOPIC) -> DataFrame:
    """Run bronze and its quarantine side by side on one stream; return the
    quarantined records."""
    out, ckpt = run_folders(spark, "bronze")
    rej, rej_ckpt = run_folders(spark, "rejects")
    stream = feed_stream(spark, base)
    drain(
        jobs.bronze_to_parquet(stream, out, ckpt, topic, "wrapped", True),
        jobs.rejects_to_parquet(stream, rej, rej_ckpt, topic, "wrapped", True),
    )
    return spark.read.parquet(rej).select("topic", "partition", "offset", "value", "reason")


def bronze_backfill(spark: SparkSession, base: str, topic: str = CUSTOMER_TOPIC) -> DataFrame:
    """Bounded rebuild of a topic's bronze history into a new folder."""
    out, _ = run_folders(spark, "backfill")
    bronze.to_bronze(of_topic(feed(spark, base), topic), "wrapped").write.parquet(out)
    return spark.read.parquet(out)


def bronze_bare_envelope(spark: SparkSession, base: str, topic: str = CUSTOMER_TOPIC) -> DataFrame:
    """Bronze rows with the envelope read at the message root."""
    return bronze.to_bronze(of_topic(feed(spark, base), topic), "bare")


def bronze_auto_envelope(spark: SparkSession, base: str, topic: str = CUSTOMER_TOPIC) -> DataFrame:
    """Streamed bronze with the envelope read from payload when present."""
    out, ckpt = run_folders(spark, "bronze-auto")
    drain(jobs.bronze_to_parquet(feed_stream(spark, base), out, ckpt, topic, "auto", True))
    return spark.read.parquet(out).select(*BRONZE_COLUMNS)


def replay_from_offsets(
    spark: SparkSession, base: str, topic: str = CUSTOMER_TOPIC,
    ranges: dict[int, tuple[int, int | None]] | None = None,
    since: str = "2026-11-07 09:00:00+00", until: str = "2026-11-07 15:00:00+00",
) -> DataFrame:
    """Bronze rows of a topic between offsets, to repair what a fault spoilt.

    ``ranges`` gives each partition's first offset and the one after its last
    (None: up to the end). Without it they are found by record time: from the
    least offset at or after ``since`` to the least at or after ``until``.
    """
    records = of_topic(feed(spark, base), topic)
    if ranges is None:
        at = lambda time: F.min(F.when(F.col("timestamp") >= F.lit(time).cast("timestamp"), F.col("offset")))
        # One row per partition of the topic reaches the driver.
        found = records.groupBy("partition").agg(at(since).alias("low"), at(until).alias("high"))
        ranges = {r.partition: (r.low, r.high) for r in found.collect() if r.low is not None}
    wanted = F.lit(False)
    for partition, (low, high) in ranges.items():
        part = (F.col("partition") == partition) & (F.col("offset") >= low)
        wanted |= part if high is None else part & (F.col("offset") < high)
    return bronze.to_bronze(records.where(wanted), "auto", keep=("partition", "offset"))


def multi_table_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Every topic flattened, one history folder per topic."""
    out, ckpt = run_folders(spark, "bronze-topics")
    drain(jobs.multi_table_to_parquet(feed_stream(spark, base), out, ckpt, True))
    # Without the schema a topic named 0123 would come back as a number.
    return spark.read.schema(BY_TOPIC).parquet(out).select("topic", *BRONZE_COLUMNS)


def feed_to_lake(spark: SparkSession, base: str) -> DataFrame:
    """Ingest every topic into histories, quarantine and current state; return what they hold."""
    out, ckpt = run_folders(spark, "lake")
    drain(lake.ingest_records(feed_stream(spark, base), out, ckpt, True))
    drain(lake.follow_state(spark, out, ckpt, True))
    return lake.contents(spark, out, feed(spark, base))


def raw_archive(spark: SparkSession, base: str, topic: str = CUSTOMER_TOPIC) -> DataFrame:
    """Archive raw values as text lines; return the lines written."""
    out, ckpt = run_folders(spark, "archive")
    drain(jobs.archive_to_text(feed_stream(spark, base), out, ckpt, topic, True))
    return jobs.read_archive(spark, out)


def print_values_text(spark: SparkSession, base: str, topic: str = CUSTOMER_TOPIC) -> DataFrame:
    """Print every value of a topic as text, tombstones as None; return the same rows."""
    drain(jobs.print_values(feed_stream(spark, base), topic, True, True))
    return messages.text_values(of_topic(feed(spark, base), topic))


def print_nonnull_values(spark: SparkSession, base: str, topic: str = CUSTOMER_TOPIC) -> DataFrame:
    """Print every value of a topic that is not a tombstone; return the same rows."""
    drain(jobs.print_values(feed_stream(spark, base), topic, False, True))
    return messages.nonnull_text_values(of_topic(feed(spark, base), topic))


def label_messages(spark: SparkSession, base: str, topic: str = CUSTOMER_TOPIC) -> DataFrame:
    """Print a label for every message of a topic; return the same rows."""
    drain(jobs.print_labels(feed_stream(spark, base), topic, True))
    return messages.labels(of_topic(feed(spark, base), topic))


def feed_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    return bronze.outcome_counts(feed(spark, base)).select(
        "topic", "records", "tombstones", "kept", "bad_utf8", "bad_message", "bad_image", "bad_key"
    )


def rejects_by_reason_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly counts of dropped records per topic and reason (auto mode)."""
    return bronze.rejects_by_hour(feed(spark, base))


def partition_offset_summary(spark: SparkSession, base: str) -> DataFrame:
    return feed_audit.partition_offsets(feed(spark, base))


def dedupe_feed_records(spark: SparkSession, base: str) -> DataFrame:
    return feed_audit.distinct_positions(feed(spark, base))


def producer_retry_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return feed_audit.producer_retries(feed(spark, base))


def orphan_tombstones(spark: SparkSession, base: str) -> DataFrame:
    return feed_audit.orphan_tombstones(feed(spark, base))


def envelope_mode_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return feed_audit.envelope_modes_by_hour(feed(spark, base))


def compacted_topic_view(spark: SparkSession, base: str) -> DataFrame:
    return feed_audit.compacted_view(feed(spark, base))


def key_envelope_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return feed_audit.key_mismatches(feed(spark, base))


def late_changes(spark: SparkSession, base: str) -> DataFrame:
    return feed_audit.late_changes(feed(spark, base))


def end_to_end_lag(spark: SparkSession, base: str) -> DataFrame:
    return changes.lag_hourly(feed(spark, base))


def lag_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return changes.lag_percentiles_approx(feed(spark, base))


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return changes.feed_changes(feed(spark, base))


def change_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    return changes.counts_hourly(_changes(spark, base))


def stream_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hourly counts maintained by a streaming query; returns its final rows."""
    out, ckpt = run_folders(spark, "change-counts")
    drain(*jobs.change_counts(feed_stream(spark, base), out, ckpt, True))
    return jobs.latest_counts(spark, out)


def distinct_changed_keys_approx(spark: SparkSession, base: str) -> DataFrame:
    return changes.distinct_keys_daily_approx(_changes(spark, base))


def hot_keys_top_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return changes.hot_keys(_changes(spark, base), k)


def heavy_hitter_keys_approx(spark: SparkSession, base: str) -> DataFrame:
    return changes.heavy_hitters_approx(_changes(spark, base))


def image_completeness_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per topic and day: updates without before images, key-only deletes."""
    return changes.image_completeness_daily(_changes(spark, base))


def transaction_summary(spark: SparkSession, base: str) -> DataFrame:
    return changes.transactions(_changes(spark, base))


def image_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    return changes.image_fields(_changes(spark, base))


def field_change_counts(spark: SparkSession, base: str) -> DataFrame:
    return changes.field_changes(_changes(spark, base), CUSTOMER_TOPIC)


def current_state_all_topics(spark: SparkSession, base: str) -> DataFrame:
    """One keyed state table per topic (a folder per topic in every batch)."""
    from changeflow.operators import state_table

    out, _ = run_folders(spark, "topic-state")
    keys = ("topic", "id")
    state_table.merge_into(spark, out, _changes(spark, base), keys, partition_by=("topic",))
    return state_table.read_live(spark, out, keys).select(
        "topic", "id", "op", "after_json", "lsn", "commit_ms"
    )


# SQL statements (DuckDB) of the results that plain SQL can state; the
# tests run it over the same tables and compare.

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS positions,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM feed_messages
GROUP BY topic, "partition"
"""

DEDUPE_FEED_RECORDS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM feed_messages
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"
  FROM feed_messages WHERE value IS NOT NULL)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS copies,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 1000 AS spread_ms
FROM pos
GROUP BY topic, "partition", key, value
HAVING count(DISTINCT "offset") >= 2
"""

COMPACTED_TOPIC_VIEW_SQL = """
SELECT topic, "partition", key, "offset", value
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
      FROM feed_messages WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""
