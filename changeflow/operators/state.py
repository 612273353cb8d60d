"""Apply change histories: current state, point-in-time state, SCD2 history.

The order of changes is the source log position (lsn), never arrival: a
late or repeated record can not replace a change with a greater lsn, and a
delete is not undone by an older change arriving after it. Per-key
"latest change" is a grouped ``max`` over structs led by the lsn, which
Spark combines map-side, so a key holding a third of the history costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.times import day_of, day_of_us, micros_to_timestamp, millis_to_timestamp
from changeflow.operators.bronze import CUSTOMER_TOPIC, of_topic, to_bronze
from changeflow.operators.changes import changes
from changeflow.schemas import BRONZE_COLUMNS

STATE_COLUMNS = ["id", "op", "after_json", "lsn", "commit_ms"]


def customer_change_rows(
    bronze_history: DataFrame, feed: DataFrame, topic: str = CUSTOMER_TOPIC
) -> DataFrame:
    """Bronze rows of an older history plus the feed's ``topic``, with a
    ``delivery`` number: 0 for the history, the feed day for feed records."""
    live = to_bronze(of_topic(feed, topic), "auto", keep=("timestamp",)).select(
        delivery_of(F.col("timestamp")).alias("delivery"), *BRONZE_COLUMNS
    )
    old = bronze_history.select(F.lit(0).alias("delivery"), *BRONZE_COLUMNS)
    return old.unionByName(live)


def customer_changes(
    bronze_history: DataFrame, feed: DataFrame, topic: str = CUSTOMER_TOPIC
) -> DataFrame:
    """Distinct customer changes of an older bronze history plus the feed.

    Feed records of ``topic`` are flattened in auto mode; rows without id,
    empty rows and non-row operations are dropped; one row per lsn.
    """
    rows = customer_change_rows(bronze_history, feed, topic).drop("delivery")
    return changes(rows, by=())


def delivered_changes(
    bronze_history: DataFrame, feed: DataFrame, topic: str = CUSTOMER_TOPIC
) -> DataFrame:
    """``delivery, id, lsn, op`` per distinct change; a change delivered more
    than once belongs to its first delivery."""
    from changeflow.operators.changes import ROW_OPS, with_source

    rows = customer_change_rows(bronze_history, feed, topic).where(
        F.col("id").isNotNull() & F.col("op").isin(*ROW_OPS)
    )
    first = with_source(rows).groupBy("lsn").agg(F.min(F.struct("delivery", "id", "op")).alias("f"))
    return first.select("f.delivery", "f.id", "lsn", "f.op")


def latest(chg: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Per key, the change with the greatest lsn (fields given in order)."""
    last = F.max(F.struct(F.col("lsn").alias("lsn"), *[F.col(f).alias(f) for f in fields]))
    return chg.groupBy(*keys).agg(last.alias("last")).select(
        *keys, "last.lsn", *[F.col(f"last.{f}").alias(f) for f in fields]
    )


def current_state(chg: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per key whose latest change is not a delete."""
    last = latest(chg, list(keys), ["op", "after_json", "commit_ms"])
    return last.where(F.col("op") != "d").select(*keys, "op", "after_json", "lsn", "commit_ms")


def state_as_of(chg: DataFrame, at_ms: int) -> DataFrame:
    """The table as it stood at epoch millisecond ``at_ms``: only changes
    committed by then count."""
    return current_state(chg.where(F.col("commit_ms") <= F.lit(at_ms)))


def deleted(chg: DataFrame) -> DataFrame:
    """Keys whose latest change is a delete, with its lsn, time and image."""
    last = latest(chg, ["id"], ["op", "commit_ms", "before_json"])
    return last.where(F.col("op") == "d").select(
        "id", "lsn", F.col("commit_ms").alias("deleted_ms"), "before_json"
    )


def history_scd2(chg: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per row image, valid from its commit until the next change of
    the key in lsn order (any operation); a delete closes without opening.

    The next change per key comes from a range-partitioned scan, so a hot
    key is split over many tasks instead of one window partition.
    """
    from changeflow.operators.ordered import with_following

    scanned = with_following(
        chg.select("id", "lsn", "op", "after_json", "commit_ms"),
        ["id"],
        ["lsn"],
        ["lsn", "commit_ms"],
        parts=parts,
    )
    return scanned.where(F.col("op").isin("c", "u", "r")).select(
        "id",
        "lsn",
        "after_json",
        F.col("commit_ms").alias("valid_from_ms"),
        F.col("next_commit_ms").alias("valid_to_ms"),
        F.col("next_lsn").isNull().alias("is_current"),
    )


_TEXT_FIELDS = ("name", "email", "country", "status", "notes", "prefs")

_TYPED_IMAGE = ", ".join(
    [f"`{f}` variant" for f in _TEXT_FIELDS]
    + ["balance_cents bigint", "tags array<string>", "updated_at bigint"]
)


def with_typed_image(df: DataFrame, image: str, alias: str = "img") -> DataFrame:
    """Add ``alias``: a customer row image parsed into a typed struct.

    The image is parsed once (behind a generator, so later expressions read
    the parsed value instead of repeating the parse). Text fields are read as
    VARIANT so a value of another JSON type reads NULL instead of its
    rendering; integers and the tag array are typed by the parser, which
    leaves a mismatched value NULL.
    """
    raw = F.from_json(F.col(image), _TYPED_IMAGE)
    parsed = df.select("*", F.inline(F.array(F.struct(raw.alias("_cf_raw")))))
    r = F.col("_cf_raw")

    def text(f: str) -> Column:
        v = r[f]
        return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))

    typed = F.struct(
        *[text(f).alias(f) for f in _TEXT_FIELDS],
        r["balance_cents"].alias("balance_cents"),
        r["tags"].alias("tags"),
        r["updated_at"].alias("updated_at"),
    )
    return parsed.select(*df.columns, typed.alias(alias))


def typed_changes(chg: DataFrame) -> DataFrame:
    """Customer changes with ``after`` parsed into typed columns."""
    rows = with_typed_image(
        chg.where(F.col("after_json").isNotNull()).select(
            "lsn", "id", "op", "commit_ms", "after_json"
        ),
        "after_json",
    )
    return rows.select(
        "lsn",
        "id",
        "op",
        millis_to_timestamp(F.col("commit_ms")).alias("commit_ts"),
        *[F.col(f"img.{c}").alias(c) for c in ("name", "email", "country", "status",
                                                 "balance_cents", "tags", "notes", "prefs")],
        micros_to_timestamp(F.col("img.updated_at")).alias("updated_at"),
    )


def _empty_row() -> Column:
    cond = F.lit(True)
    for c in BRONZE_COLUMNS:
        cond = cond & F.col(c).isNull()
    return cond


def bronze_dedupe(bronze: DataFrame) -> DataFrame:
    """Drop rows written twice and all-NULL rows; any difference keeps both."""
    return bronze.where(~_empty_row()).dropDuplicates(BRONZE_COLUMNS)


def bronze_quality_daily(bronze: DataFrame) -> DataFrame:
    """Per UTC day of ``ts_us``: rows, empty rows, rows without key, distinct
    rows and unexpected operations."""
    full = F.struct(*[F.col(c) for c in BRONZE_COLUMNS])
    return bronze.groupBy(day_of_us(F.col("ts_us")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_empty_row()).alias("empty_rows"),
        F.count_if(F.col("id").isNull()).alias("null_id_rows"),
        F.count_distinct(full).alias("distinct_rows"),
        F.count_if(F.col("op").isNotNull() & ~F.col("op").isin("c", "u", "d", "r")).alias(
            "other_ops"
        ),
    )


def delivery_of(ts: Column, first_day: str = "2026-11-02", last: int = 7) -> Column:
    """Delivery number of a feed record: its UTC day counted from
    ``first_day`` as 1, clamped to 1..``last``."""
    n = F.datediff(day_of(ts), F.lit(first_day).cast("date")) + 1
    return F.least(F.greatest(n, F.lit(1)), F.lit(last))


def merge_steps(deliveries: DataFrame, last: int = 7) -> DataFrame:
    """Merge numbered deliveries of changes into a keyed state, one after
    another, and report each step.

    ``deliveries`` holds ``delivery, id, lsn, op``. The state keeps, per id,
    the change with the greatest lsn merged so far, deletes included, so a
    smaller lsn arriving later is ignored. Per step: live ids, and ids
    inserted, removed or updated by that step.

    Each key collapses to at most one row per delivery before the per-key
    scan, so even a very hot key has only as many rows as deliveries.
    """
    best = deliveries.groupBy("id", "delivery").agg(
        F.max(F.struct("lsn", "op")).alias("best")
    )
    w = Window.partitionBy("id").orderBy("delivery")
    running = best.withColumn(
        "now", F.max("best").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("before", F.lag("now").over(w))
    live_now = F.col("now.op") != "d"
    live_before = F.coalesce(F.col("before.op") != "d", F.lit(False))
    changed = ~F.col("now.lsn").eqNullSafe(F.col("before.lsn"))
    steps = running.where(changed).groupBy("delivery").agg(
        F.count_if(live_now & ~live_before).alias("inserted"),
        F.count_if(~live_now & live_before).alias("removed"),
        F.count_if(live_now & live_before).alias("updated"),
    )
    # Every delivery 0..last reports a step, also one that brought nothing.
    all_steps = deliveries.sparkSession.range(0, last + 1).select(
        F.col("id").cast("int").alias("delivery")
    )
    per_step = all_steps.join(steps, "delivery", "left").na.fill(0, ["inserted", "removed", "updated"])
    # Few rows (one per delivery): the running total is a tiny window.
    total = F.sum(F.col("inserted") - F.col("removed")).over(
        Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_step.select(
        F.col("delivery").cast("int").alias("delivery"),
        total.cast("bigint").alias("live_ids"),
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("removed").cast("bigint").alias("removed"),
        F.col("updated").cast("bigint").alias("updated"),
    )


def states_per_delivery(deliveries: DataFrame, last: int = 7) -> DataFrame:
    """The keyed state after each delivery 0..``last``: per id, the change with
    the greatest lsn merged so far, deletes included (``delivery, id, lsn,
    op``).

    Each key collapses to at most one row per delivery, a running maximum
    over those few rows gives the state from that delivery on, and each row
    is repeated for the deliveries until the key's next change.
    """
    best = deliveries.groupBy("id", "delivery").agg(F.max(F.struct("lsn", "op")).alias("best"))
    w = Window.partitionBy("id").orderBy("delivery")
    running = best.select(
        "id",
        "delivery",
        F.max("best").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("now"),
        F.coalesce(F.lead("delivery").over(w) - 1, F.lit(last)).alias("until"),
    )
    return running.select(
        F.explode(F.sequence("delivery", "until")).alias("delivery"),
        "id",
        F.col("now.lsn").alias("lsn"),
        F.col("now.op").alias("op"),
    )


def merge_in_steps(deliveries: DataFrame, folder: str, last: int = 7) -> DataFrame:
    """Merge deliveries 0..``last`` one after another, write the keyed state
    after each as ``<folder>/state/delivery=<d>``, and report each step.

    The deliveries are materialised once; the states of all steps are
    written by one job, and the report comes from the same per-key rows.
    """
    spark = deliveries.sparkSession
    staged = f"{folder}/deliveries"
    deliveries.select("delivery", "id", "lsn", "op").write.parquet(staged)
    changes = spark.read.parquet(staged)
    states_per_delivery(changes, last).write.partitionBy("delivery").parquet(f"{folder}/state")
    return merge_steps(changes, last)


IMAGE_FIELDS = ["name", "email", "country", "status", "balance_cents", "tags", "notes", "prefs",
                "updated_at"]


def states_at_exports(chg: DataFrame, cuts: list[tuple[int, int]]) -> DataFrame:
    """The state (``version, id, lsn, op, after_json``) at each export time.

    ``cuts`` holds (version, export epoch ms). Each change is assigned to the
    first export at or after its commit; per key the latest change per
    export is kept and carried forward over the few export rows of the key,
    then repeated for the exports it stays valid for. Changes are shuffled
    once, whatever the number of exports.
    """
    ordered = sorted(cuts, key=lambda c: c[1])
    if not ordered:
        return chg.sparkSession.createDataFrame(
            [], "version int, id bigint, lsn bigint, op string, after_json string"
        )
    versions = F.array(*[F.lit(v) for v, _ in ordered])
    first = None
    for rank, (_, at_ms) in enumerate(ordered):
        cond = F.col("commit_ms") <= F.lit(at_ms)
        first = F.when(cond, rank) if first is None else first.when(cond, rank)
    assigned = chg.where(F.col("commit_ms").isNotNull()).withColumn("_cf_rank", first)
    best = assigned.where(F.col("_cf_rank").isNotNull()).groupBy("id", "_cf_rank").agg(
        F.max(F.struct("lsn", "op", "after_json")).alias("best")
    )
    w = Window.partitionBy("id").orderBy("_cf_rank")
    running = best.select(
        "id",
        "_cf_rank",
        F.max("best").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("now"),
        F.coalesce(F.lead("_cf_rank").over(w) - 1, F.lit(len(ordered) - 1)).alias("_cf_until"),
    )
    spread = running.select(
        "id", "now", F.explode(F.sequence("_cf_rank", "_cf_until")).alias("_cf_at")
    )
    return spread.select(
        F.element_at(versions, F.col("_cf_at") + 1).alias("version"),
        "id",
        F.col("now.lsn").alias("lsn"),
        F.col("now.op").alias("op"),
        F.col("now.after_json").alias("after_json"),
    )


def reconcile(exports: DataFrame, chg: DataFrame) -> DataFrame:
    """Compare each export with the state rebuilt as of its export time.

    One row per version and id that disagree: ``missing_in_state``,
    ``missing_in_export`` or ``different`` (typed field comparison,
    null-safe, arrays in order).
    """
    rows = exports.dropDuplicates()
    # One row per export version reaches the driver: the export times.
    cuts = [
        (r.version, r.at_ms)
        for r in rows.groupBy("version")
        .agg(F.unix_millis(F.max("exported_at")).alias("at_ms"))
        .collect()
    ]
    states = states_at_exports(chg, cuts)
    state = with_typed_image(
        states.where(F.col("op") != "d").select("version", "id", "after_json"), "after_json"
    )
    state = state.select(
        "version",
        "id",
        F.struct(
            *[F.col(f"img.{c}").alias(c) for c in IMAGE_FIELDS if c != "updated_at"],
            micros_to_timestamp(F.col("img.updated_at")).alias("updated_at"),
        ).alias("s"),
    )
    export = rows.dropDuplicates(["version", "id"]).select(
        "version", "id", F.struct(*[F.col(c) for c in IMAGE_FIELDS]).alias("e")
    )
    joined = state.join(export, ["version", "id"], "full")
    status = (
        F.when(F.col("s").isNull(), "missing_in_state")
        .when(F.col("e").isNull(), "missing_in_export")
        .when(~F.col("s").eqNullSafe(F.col("e")), "different")
    )
    return joined.select("version", "id", status.alias("status")).where(F.col("status").isNotNull())
