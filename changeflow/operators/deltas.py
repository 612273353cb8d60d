"""What changed in a table between moments, whatever happened in between."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.times import day_of_ms
from changeflow.operators.state import with_typed_image


def canonical_json(text: Column) -> Column:
    """A JSON text with its keys in order and its numbers written one way, so that
    equal values have equal texts. What doesn't parse stays as it is."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def net_change(changes: DataFrame, last_ms: int, next_ms: int) -> DataFrame:
    """What turns the table as of ``last_ms`` into the table as of ``next_ms``.

    ``op`` is ``c``, ``d`` or ``u``; ``after_json`` and ``lsn`` belong to the new row and
    are NULL for ``d``. Keys created and deleted in between, changed back, or only
    read again give no row. Images are compared as JSON values.

    Both states come from one aggregation, which combines before the shuffle.
    """
    row = F.struct("lsn", "op", "after_json")
    at = lambda ms: F.max(F.when(F.col("commit_ms") <= ms, row))
    both = changes.groupBy("id").agg(at(last_ms).alias("old"), at(next_ms).alias("new"))
    live = lambda side: F.when(F.col(f"{side}.op") != "d", F.col(side)).alias(side)
    both = both.where(~F.col("old.lsn").eqNullSafe(F.col("new.lsn"))).select("id", live("old"), live("new"))
    old, new = F.col("old.after_json"), F.col("new.after_json")
    same = old.eqNullSafe(new) | canonical_json(old).eqNullSafe(canonical_json(new))
    op = (
        F.when(F.col("old").isNull() & F.col("new").isNotNull(), "c")
        .when(F.col("old").isNotNull() & F.col("new").isNull(), "d")
        .when(F.col("new").isNotNull() & ~same, "u")
    )
    return both.select("id", op.alias("op"), new.alias("after_json"), F.col("new.lsn").alias("lsn")).where("op is not null")


def base_daily(changes: DataFrame, first: str, last: str) -> DataFrame:
    """Per day from ``first`` to ``last`` (UTC, both included) and status: how many
    customers there are at its end, and the sum of their ``balance_cents``.

    A missing or non-text status forms a group of its own. Balances that aren't
    integers are left out; without any the sum is NULL. Days without changes repeat
    the day before. Changes without a commit time never count.

    No state is built for each day. A customer's changes shrink to one for each day,
    a change of its deciding row takes it out of one status and into another, and
    running sums over these few rows per status give the figures.
    """
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    rows = with_typed_image(changes.where("commit_ms is not null").select("id", "lsn", "op", "commit_ms", "after_json"), "after_json")
    row = F.struct("lsn", "op", F.col("img.status").alias("status"), F.col("img.balance_cents").alias("balance"))
    daily = rows.groupBy("id", F.greatest(day_of_ms(F.col("commit_ms")), start).alias("day")).agg(F.max(row).alias("best"))
    move = lambda sign, row: F.struct(F.lit(sign).alias("sign"), F.col(row).alias("is"))
    days = Window.partitionBy("id").orderBy("day")  # a customer has one row for each day at most
    moves = (
        daily.where(F.col("day") <= end)
        .withColumn("now", F.max("best").over(days.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("before", F.lag("now").over(days))
        .where(~F.col("now.lsn").eqNullSafe(F.col("before.lsn")) | F.col("before").isNull())
        .select("day", F.explode(F.array(move(1, "now"), move(-1, "before"))).alias("x"))
        .where("x.is.op != 'd'")
    )
    sign, balance = F.col("x.sign"), F.col("x.is.balance")
    per_day = moves.groupBy(F.col("x.is.status").alias("status"), "day").agg(
        F.sum(sign).alias("customers"), F.sum(sign * balance).alias("balance"), F.sum(F.when(balance.isNotNull(), sign)).alias("known")
    )
    status = Window.partitionBy("status").orderBy("day")  # as many rows as days
    so_far = status.rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name)
    until = F.coalesce(F.date_sub(F.lead("day").over(status), 1), end)
    return (
        per_day.select("status", "day", until.alias("until"), total("customers"), total("balance"), total("known"))
        .where("customers > 0")
        .select(F.explode(F.sequence("day", "until")).alias("day"), "status", "customers", F.when(F.col("known") > 0, F.col("balance")).alias("balance_cents"))
    )
