"""A keyed current-state table stored merge-on-read.

The table lives in a folder: ``log/batch=<n>`` holds, per key, the latest
change of one merge (a run or a micro-batch), deletes included, and
``base/upto=<n>`` optionally holds a compacted snapshot of every batch up
to ``n``. Reading takes, per key, the change with the greatest lsn over the
newest base and the batches after it, so a merge costs what the new changes
cost, an older change merged later never replaces a newer one, and a
deleted key keeps its lsn. No file is ever rewritten or deleted; a batch
written twice after a failure only repeats rows, which the read merges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.state import latest
from changeflow.streaming.sinks import list_names

VALUES = ["op", "after_json", "commit_ms"]
#: Columns are read with these types, else a topic named 0123, which names a
#: folder, would come back as a number. Other keys are text.
_TYPES = {"id": "bigint", "lsn": "bigint", "commit_ms": "bigint"}


def complete(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the ``prefix=<n>`` sub-folders whose write finished."""
    done = []
    for name in list_names(spark, folder):
        if name.startswith(prefix + "=") and "_SUCCESS" in list_names(spark, f"{folder}/{name}"):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def _columns(keys: Sequence[str]) -> list[str]:
    return [*keys, "lsn", *VALUES]


def write_batch(
    changes: DataFrame, output: str, batch: int, keys: Sequence[str] = ("id",),
    partition_by: Sequence[str] = (),
) -> None:
    """Store the latest change per key of ``changes`` as batch ``batch``.
    Writing a batch again (a replay) only adds rows the read merges away."""
    merged = latest(changes.select(*_columns(keys)), list(keys), VALUES).select(*_columns(keys))
    writer = merged.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{output}/log/batch={batch}")


def merge_into(
    spark: SparkSession, output: str, changes: DataFrame, keys: Sequence[str] = ("id",),
    partition_by: Sequence[str] = (),
) -> int:
    """Upsert ``changes`` (key columns, lsn, op, after_json, commit_ms) as the
    next batch of the table; returns its number."""
    done = complete(spark, f"{output}/log", "batch")
    batch = (done[-1] + 1) if done else 0
    write_batch(changes, output, batch, keys, partition_by)
    return batch


def read_state(spark: SparkSession, output: str, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Every key with its latest change, deletes included."""
    cols = _columns(keys)
    schema = ", ".join(f"`{c}` {_TYPES.get(c, 'string')}" for c in cols)
    log = spark.read.schema(f"{schema}, batch int").parquet(f"{output}/log")
    bases = complete(spark, f"{output}/base", "upto")
    if bases:
        upto = bases[-1]
        log = log.where(F.col("batch") > upto).select(*cols).unionByName(
            spark.read.parquet(f"{output}/base/upto={upto}").select(*cols)
        )
    return latest(log, list(keys), VALUES).select(*cols)


def read_live(spark: SparkSession, output: str, keys: Sequence[str] = ("id",)) -> DataFrame:
    """The current table: keys whose latest change is not a delete."""
    state = read_state(spark, output, keys)
    return state.where(F.col("op") != "d").select(*keys, "op", "after_json", "lsn", "commit_ms")


def compact(spark: SparkSession, output: str, keys: Sequence[str] = ("id",)) -> int:
    """Fold every finished batch into a new base snapshot; reads then skip the
    folded batches. Returns the last batch folded in."""
    upto = complete(spark, f"{output}/log", "batch")[-1]
    if upto not in complete(spark, f"{output}/base", "upto"):
        read_state(spark, output, keys).write.mode("append").parquet(
            f"{output}/base/upto={upto}"
        )
    return upto
