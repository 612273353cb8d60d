"""Messages for a topic whose retention has dropped them, made from the stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import one_object
from changeflow.functions.times import millis_to_timestamp
from changeflow.operators.ordered import numbered


def _object(text: str) -> Column:
    return F.when(one_object(F.col(text)), F.col(text))


def refill(changes: DataFrame, topic: str, partitions: int = 3, parts: int | None = None) -> DataFrame:
    """The distinct ``changes`` of one table as records of ``topic``, in the feed's columns
    and with each one's ``lsn``.

    Values are bare envelopes with the images' own text; an image that isn't an object
    becomes null. A delete is followed by a tombstone. A key's records share a partition (its
    id modulo ``partitions``), in the order of the source's log, with offsets from 0. Changes
    without an lsn have no place in that order and are left out.

    Offsets are counted over ranges of the log, so a topic with few partitions, or one
    very busy customer, is still spread over many tasks.
    """
    member = lambda name, text: F.concat(F.lit(f'"{name}":'), F.coalesce(text.cast("string"), F.lit("null")))
    members = [
        *(member(name, _object(f"{name}_json")) for name in ("before", "after", "source")),
        member("op", F.concat(F.lit('"'), "op", F.lit('"'))),
        *(member(name, F.col(name)) for name in ("ts_ms", "ts_us", "ts_ns")),
    ]
    rows = changes.where("lsn is not null").select(
        F.pmod("id", F.lit(partitions)).cast("int").alias("partition"), "lsn",
        F.explode(F.when(F.col("op") == "d", F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("tombstone"),
        F.to_json(F.struct("id")).cast("binary").alias("key"),
        F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}")).alias("value"),
        millis_to_timestamp(F.coalesce("ts_ms", "commit_ms")).alias("timestamp"),
    )
    return numbered(rows, ["partition"], ["lsn", "tombstone"], "offset", parts).select(
        "key", F.when(~F.col("tombstone"), F.col("value")).cast("binary").alias("value"), F.lit(topic).alias("topic"),
        "partition", "offset", "timestamp", F.lit(0).alias("timestampType"), "lsn",
    )
