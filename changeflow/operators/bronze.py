"""Bronze ingestion: flatten change envelopes into an append-only history.

All functions take a feed ``DataFrame`` in the Kafka source schema (batch
or streaming) and return a ``DataFrame``; nothing is applied or merged,
repeats stay repeated and late records stay where they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.envelope import OUTCOMES, classify
from changeflow.schemas import BRONZE_COLUMNS

#: Default change topic of the customer table.
CUSTOMER_TOPIC = "shopdb.public.customers"

REJECT_REASONS = ("bad_utf8", "bad_message", "bad_image", "bad_key")


def of_topic(feed: DataFrame, topic: str | None) -> DataFrame:
    """Records of one topic (all topics when ``topic`` is None)."""
    return feed if topic is None else feed.where(F.col("topic") == topic)


def to_bronze(
    feed: DataFrame, mode: str = "wrapped", keep: tuple[str, ...] = (), key: str = "id"
) -> DataFrame:
    """Kept records as the eight bronze columns, after the ``keep`` columns.

    ``mode`` is where the envelope is read: ``wrapped`` (under ``payload``),
    ``bare`` (at the root) or ``auto`` (``payload`` when the root has it).
    ``key`` is the images' key field.
    """
    return (
        classify(feed, mode, key=key)
        .where(F.col("outcome") == "kept")
        .select(*keep, *BRONZE_COLUMNS)
    )


def rejects(feed: DataFrame, mode: str = "wrapped") -> DataFrame:
    """Non-tombstone records that bronze ingestion drops, with the reason."""
    return (
        classify(feed, mode)
        .where(F.col("outcome").isin(*REJECT_REASONS))
        .select("topic", "partition", "offset", "value", F.col("outcome").alias("reason"))
    )


def multi_table(feed: DataFrame) -> DataFrame:
    """Bronze rows of every topic (envelope read in ``auto`` mode), with topic."""
    return to_bronze(feed, "auto", keep=("topic",))


def outcome_counts(feed: DataFrame, mode: str = "auto") -> DataFrame:
    """Per topic: records and the count of each outcome; they always add up."""
    counts = [F.count_if(F.col("outcome") == o).alias(_plural(o)) for o in OUTCOMES]
    return classify(feed, mode).groupBy("topic").agg(F.count(F.lit(1)).alias("records"), *counts)


def rejects_by_hour(feed: DataFrame, mode: str = "auto") -> DataFrame:
    """Per topic, arrival hour and reason: records bronze ingestion drops.

    A converter or producer fault shows up as a burst of one reason.
    """
    from changeflow.functions.times import hour_of

    return (
        classify(feed, mode)
        .where(F.col("outcome").isin(*REJECT_REASONS))
        .groupBy("topic", hour_of(F.col("timestamp")).alias("hour"), F.col("outcome").alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def _plural(outcome: str) -> str:
    return {"tombstone": "tombstones"}.get(outcome, outcome)
