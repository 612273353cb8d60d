"""Per-key ordered scans that stay balanced when one key is huge.

``Window.partitionBy(key)`` sends every row of a key to one task; a key
holding a third of a table would then run in a single task. These helpers
instead range-partition on (key, order), which splits a hot key over as many
partitions as its size needs, compute the scan inside each range partition,
and repair the partition boundaries with a table holding one row per range
partition. That table is bounded by the partition count, not by the data,
so broadcasting it is safe.

The range-partitioned rows are checkpointed to the shared checkpoint folder:
the partition each row fell in must stay fixed between the scan and the
boundary repair, and the lineage is cut so a lost executor does not redo
the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import work_dir

_PART = "_cf_part"


def _partitions(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, 1)


def _ranged(df: DataFrame, keys: Sequence[str], parts: int | None) -> DataFrame:
    work_dir(df.sparkSession)  # the checkpoint needs the shared folder
    ranged = df.repartitionByRange(_partitions(df, parts), *keys).withColumn(
        _PART, F.spark_partition_id()
    )
    return ranged.checkpoint(eager=True)


def _same(group: Sequence[str], other: Column) -> Column:
    cond = F.lit(True)
    for g in group:
        cond = cond & F.col(g).eqNullSafe(other[g])
    return cond


def with_following(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "next_",
    parts: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the next row
    of the same group in ``order`` (NULL on the last row of a group).

    ``order`` must be unique within a group.
    """
    keys = [*group, *order]
    fields = list(dict.fromkeys([*keys, *carry]))
    row = F.struct(*[F.col(c).alias(c) for c in fields])
    ranged = _ranged(df, keys, parts)
    # Next row inside the same range partition.
    w = Window.partitionBy(_PART).orderBy(*keys)
    local = ranged.withColumn("_cf_next", F.lead(row).over(w))
    # First row of every non-empty range partition, then the first row of the
    # following non-empty partition: one row per partition.
    firsts = ranged.groupBy(_PART).agg(F.min(row).alias("_cf_first"))
    bridge = firsts.select(
        _PART, F.lead("_cf_first").over(Window.orderBy(_PART)).alias("_cf_bridge")
    )
    # One row per range partition: bounded by the partition count.
    joined = local.join(F.broadcast(bridge), _PART, "left")
    successor = F.coalesce(F.col("_cf_next"), F.col("_cf_bridge"))
    same = _same(group, successor)
    out = joined.select(
        *df.columns,
        *[F.when(successor.isNotNull() & same, successor[c]).alias(prefix + c) for c in carry],
    )
    return out


def with_prior_max(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    alias: str,
    parts: int | None = None,
) -> DataFrame:
    """Add ``alias``: the greatest ``value`` among the earlier rows of the same
    group in ``order`` (NULL on a group's first row). ``value`` may be a struct,
    compared field by field.
    """
    keys = [*group, *order]
    ranged = _ranged(df, keys, parts)
    w = (
        Window.partitionBy(_PART, *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumn("_cf_local", F.max(value).over(w))
    gstruct = F.struct(*[F.col(g).alias(g) for g in group])
    edges = ranged.groupBy(_PART).agg(
        F.min(gstruct).alias("_cf_first_group"), F.max(gstruct).alias("_cf_last_group")
    )
    # Greatest value of each partition's last group inside that partition.
    # One row per range partition: bounded by the partition count.
    last_rows = ranged.join(F.broadcast(edges), _PART).where(
        F.struct(*[F.col(g).alias(g) for g in group]).eqNullSafe(F.col("_cf_last_group"))
    )
    tail = last_rows.groupBy(_PART, "_cf_first_group", "_cf_last_group").agg(
        F.max(value).alias("_cf_tail")
    )
    # Running greatest tail of each group across partitions, and the carry
    # into the next non-empty partition when that partition starts with it.
    run = tail.withColumn(
        "_cf_run",
        F.max("_cf_tail").over(
            Window.partitionBy("_cf_last_group").orderBy(_PART).rowsBetween(
                Window.unboundedPreceding, 0
            )
        ),
    )
    seq = Window.orderBy(_PART)
    carry = run.select(
        _PART,
        "_cf_first_group",
        F.lag("_cf_last_group").over(seq).alias("_cf_prev_group"),
        F.lag("_cf_run").over(seq).alias("_cf_prev_run"),
    ).select(
        _PART,
        "_cf_first_group",
        F.when(
            F.col("_cf_prev_group").eqNullSafe(F.col("_cf_first_group")), F.col("_cf_prev_run")
        ).alias("_cf_carry"),
    )
    # One row per non-empty range partition: bounded by the partition count.
    joined = local.join(F.broadcast(carry), _PART, "left")
    starts_here = F.struct(*[F.col(g).alias(g) for g in group]).eqNullSafe(F.col("_cf_first_group"))
    carried = F.when(starts_here, F.col("_cf_carry"))
    prior = F.when(
        F.col("_cf_local").isNull(), carried
    ).when(carried.isNull(), F.col("_cf_local")).otherwise(F.greatest("_cf_local", carried))
    return joined.select(*df.columns, prior.alias(alias))


def numbered(
    df: DataFrame, group: Sequence[str], order: Sequence[str], alias: str, parts: int | None = None
) -> DataFrame:
    """Add ``alias``: the row's number within its group in ``order``, from 0 without gaps.

    ``order`` must be unique within a group, and group columns must not be NULL.
    """
    ranged = _ranged(df, [*group, *order], parts)
    local = F.row_number().over(Window.partitionBy(_PART, *group).orderBy(*order))
    # One row per range partition and group in it.
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(_PART, *group).agg(F.count(F.lit(1)).alias("_cf_rows"))
    before = sizes.select(_PART, *group, F.coalesce(F.sum("_cf_rows").over(earlier), F.lit(0)).alias("_cf_before"))
    counted = ranged.withColumn("_cf_local", local).join(before, [_PART, *group])
    return counted.select(*df.columns, (F.col("_cf_before") + F.col("_cf_local") - 1).alias(alias))
