"""Audits of a change feed as delivered: positions, repeats and formats.

These look at records (topic, partition, offset, key, value), not at the
changes inside them, and answer questions about the transport: which
offsets are held or missing, what was delivered twice, what a compacted
topic keeps, whether keys and envelopes agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.envelope import classify
from changeflow.functions.json import has_key, one_object
from changeflow.functions.text import raw_text
from changeflow.functions.times import hour_of
from changeflow.operators.changes import with_source

POSITION = ["topic", "partition", "offset"]


def distinct_positions(feed: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset). Records at one position are
    copies of each other, so which one survives does not matter."""
    return feed.dropDuplicates(POSITION)


def partition_offsets(feed: DataFrame) -> DataFrame:
    """Per topic partition: offsets held, gaps inside the range and repeats."""
    return (
        feed.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("offset").alias("positions"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .select(
            "topic",
            "partition",
            "rows",
            "positions",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("positions")).alias("missing"),
            (F.col("rows") - F.col("positions")).alias("repeated"),
            "first_time",
            "last_time",
        )
    )


def content_digest(key: str = "key", value: str = "value") -> F.Column:
    """A fixed-size digest standing for the exact (key, value) bytes.

    SHA-256 of both byte strings with their lengths and the key's nullness,
    so grouping by content shuffles 40 bytes per record instead of the
    message itself.
    """
    k, v = F.col(key), F.col(value)
    return F.struct(
        k.isNull().alias("key_null"),
        F.coalesce(F.octet_length(k), F.lit(0)).alias("key_len"),
        F.octet_length(v).alias("value_len"),
        F.unhex(F.sha2(F.concat(F.coalesce(k, F.lit(b"").cast("binary")), v), 256)).alias("sha"),
    )


def producer_retries(feed: DataFrame) -> DataFrame:
    """Messages published more than once at different offsets.

    Groups non-tombstone records by topic, partition and the exact key and
    value bytes; a group with two or more positions is a retry.
    """
    return (
        feed.where(F.col("value").isNotNull())
        .select("topic", "partition", "offset", "timestamp", content_digest().alias("content"))
        .groupBy("topic", "partition", "content")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count_distinct("offset").alias("copies"),
            F.min("timestamp").alias("t0"),
            F.max("timestamp").alias("t1"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "topic",
            "partition",
            "first_offset",
            "last_offset",
            "copies",
            F.floor((F.unix_micros("t1") - F.unix_micros("t0")) / F.lit(1000))
            .cast("bigint")
            .alias("spread_ms"),
        )
    )


def orphan_tombstones(feed: DataFrame) -> DataFrame:
    """Tombstones whose previous offset does not hold a kept delete of the
    same key in the same topic partition."""
    tombstones = distinct_positions(
        feed.where(F.col("value").isNull()).select("topic", "partition", "offset", "key")
    )
    # Copies of one record collapse map-side before the join, so a record
    # delivered many times does not pile up on one join key.
    deletes = distinct_positions(
        classify(feed.where(F.col("value").isNotNull()), "auto")
        .where((F.col("outcome") == "kept") & (F.col("op") == "d"))
        .select(
            "topic",
            "partition",
            (F.col("offset") + 1).alias("offset"),
            F.col("key").alias("delete_key"),
        )
    )
    t, d = tombstones.alias("t"), deletes.alias("d")
    cond = (
        (F.col("t.topic") == F.col("d.topic"))
        & (F.col("t.partition") == F.col("d.partition"))
        & (F.col("t.offset") == F.col("d.offset"))
        & F.col("t.key").eqNullSafe(F.col("d.delete_key"))
    )
    return t.join(d, cond, "left_anti").select("topic", "partition", "offset", "key")


def envelope_modes_by_hour(feed: DataFrame) -> DataFrame:
    """Hourly counts of wrapped, bare, tombstone and unreadable records.

    A change of converter settings shows up as a switch between wrapped
    and bare; no envelope is parsed, only the outer object's keys.
    """
    text = raw_text(F.col("value"))
    readable = F.coalesce(F.is_valid_utf8(text), F.lit(False)) & one_object(text)
    kind = (
        F.when(F.col("value").isNull(), "tombstone")
        .when(~readable, "unreadable")
        .when(has_key(text, "payload"), "wrapped")
        .otherwise("bare")
    )
    return (
        feed.select("topic", hour_of(F.col("timestamp")).alias("hour"), kind.alias("kind"))
        .groupBy("topic", "hour")
        .agg(
            F.count_if(F.col("kind") == "wrapped").alias("wrapped"),
            F.count_if(F.col("kind") == "bare").alias("bare"),
            F.count_if(F.col("kind") == "tombstone").alias("tombstones"),
            F.count_if(F.col("kind") == "unreadable").alias("unreadable"),
        )
    )


def compacted_view(feed: DataFrame) -> DataFrame:
    """What log compaction keeps: the latest record per key, and no key
    whose latest record is a tombstone. Values are not parsed."""
    latest = (
        feed.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max(F.struct("offset", "value")).alias("last"))
    )
    return latest.where(F.col("last.value").isNotNull()).select(
        "topic", "partition", "key", F.col("last.offset").alias("offset"),
        F.col("last.value").alias("value"),
    )


def key_id(key: F.Column) -> F.Column:
    """The id a record key names: ``payload.id`` when the key is one JSON
    object with a ``payload`` key, else its root ``id``; NULL when absent,
    not an integer, or the key is not one JSON object."""
    from changeflow.functions.json import integer_path

    text = raw_text(key)
    ok = F.coalesce(F.is_valid_utf8(text), F.lit(False)) & one_object(text)
    wrapped = has_key(text, "payload")
    return F.when(
        ok,
        F.when(wrapped, integer_path(text, ["payload", "id"])).otherwise(
            integer_path(text, ["id"])
        ),
    )


def key_mismatches(feed: DataFrame) -> DataFrame:
    """Kept records whose key names another id than their envelope."""
    kept = (
        classify(feed.where(F.col("key").isNotNull()), "auto")
        .where(F.col("outcome") == "kept")
        .select("topic", "partition", "offset", key_id(F.col("key")).alias("key_id"), "id")
    )
    return distinct_positions(kept.where(~F.col("key_id").eqNullSafe(F.col("id"))))


def late_changes(feed: DataFrame, parts: int | None = None) -> DataFrame:
    """Changes that reach a partition after a newer change of the same key.

    Within each topic partition, in offset order, a change is late when its
    log position (source lsn) is below the greatest one among earlier
    changes of the same id; last-write-wins would apply it wrongly.
    """
    from changeflow.operators.ordered import with_prior_max

    kept = (
        classify(feed, "auto")
        .where((F.col("outcome") == "kept") & F.col("id").isNotNull())
        .select("topic", "partition", "offset", "id", "source_json")
    )
    changes = with_source(kept).where(F.col("lsn").isNotNull()).select(
        "topic", "partition", "offset", "id", "lsn", "commit_ms"
    )
    changes = distinct_positions(changes).withColumn(
        "seen", F.struct(F.col("lsn").alias("lsn"), F.col("commit_ms").alias("commit_ms"))
    )
    scanned = with_prior_max(
        changes, ["topic", "partition", "id"], ["offset"], "seen", "prior", parts=parts
    )
    return scanned.where(F.col("lsn") < F.col("prior.lsn")).select(
        "topic",
        "partition",
        "offset",
        "id",
        "lsn",
        F.col("prior.lsn").alias("max_prior_lsn"),
        (F.col("prior.commit_ms") - F.col("commit_ms")).alias("behind_ms"),
    )
