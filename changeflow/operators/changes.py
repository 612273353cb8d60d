"""Analytics over captured changes: counts, hot keys, transactions, drift, lag.

"Changes" are bronze rows with a key and a row operation (c, u, d, r),
one per topic and source log position (lsn): a producer retry or an export
overlap repeats a change, it does not make a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.envelope import classify
from changeflow.functions.json import by_value
from changeflow.functions.times import day_of_ms, epoch_ms, hour_of, hour_of_ms

ROW_OPS = ("c", "u", "d", "r")

_SOURCE = "lsn bigint, ts_ms bigint, txId bigint, `schema` string, `table` string"


def with_source(df: DataFrame) -> DataFrame:
    """Add the source block's ``lsn``, ``commit_ms`` (source ts_ms), ``tx_id``,
    ``src_schema`` and ``src_table``; a field of the wrong type reads NULL."""
    src = F.from_json(F.col("source_json"), _SOURCE)
    parsed = df.select("*", src.alias("_cf_src"))
    return parsed.select(
        *df.columns,
        F.col("_cf_src.lsn").alias("lsn"),
        F.col("_cf_src.ts_ms").alias("commit_ms"),
        F.col("_cf_src.txId").alias("tx_id"),
        F.col("_cf_src.schema").alias("src_schema"),
        F.col("_cf_src.table").alias("src_table"),
    )


def change_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows that are row changes (non-NULL id, operation c, u, d or r),
    with their source fields; repeats not yet removed."""
    return with_source(bronze.where(F.col("id").isNotNull() & F.col("op").isin(*ROW_OPS)))


def changes(bronze: DataFrame, by: tuple[str, ...] = ("topic",)) -> DataFrame:
    """Distinct changes of a bronze history (with ``topic`` unless ``by`` is
    empty): non-NULL id, a row operation, one row per (``by``, lsn)."""
    return change_rows(bronze).dropDuplicates([*by, "lsn"])


def feed_change_rows(feed: DataFrame) -> DataFrame:
    """Row changes of every topic of a feed (auto mode), repeats included."""
    from changeflow.operators.bronze import multi_table

    return change_rows(multi_table(feed))


def feed_changes(feed: DataFrame) -> DataFrame:
    """Distinct changes of every topic of a feed (envelopes read in auto mode)."""
    return feed_change_rows(feed).dropDuplicates(["topic", "lsn"])


def counts_hourly(chg: DataFrame) -> DataFrame:
    """Per topic, commit hour and operation: changes and distinct keys."""
    return (
        chg.groupBy("topic", hour_of_ms(F.col("commit_ms")).alias("hour"), "op")
        .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("distinct_ids"))
    )


def distinct_keys_daily_approx(chg: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic and commit day: HyperLogLog++ estimate of distinct keys.

    ``rsd`` is the relative standard deviation; 0.01 keeps 95% of estimates
    within 2% and all within 5%, with a fixed 16 KB sketch per group.
    """
    return chg.groupBy("topic", day_of_ms(F.col("commit_ms")).alias("day")).agg(
        F.approx_count_distinct("id", rsd).alias("approx_ids")
    )


def per_key_counts(chg: DataFrame) -> DataFrame:
    """Changes per (topic, id), with the topic total beside each row."""
    counts = chg.groupBy("topic", "id").agg(F.count(F.lit(1)).alias("changes"))
    # Totals come from the per-key counts, so the changes are computed once;
    # one row per topic is a handful of rows whatever the data size.
    totals = counts.groupBy("topic").agg(F.sum("changes").alias("topic_changes"))
    return counts.join(F.broadcast(totals), "topic")


def hot_keys(chg: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most changed keys of each topic with their share.

    The rank filter lets Spark keep only ``k`` rows per topic in each task
    before the shuffle (window group limit), so a topic with billions of
    keys still sends ``k`` rows per task to the final ranking.
    """
    counts = per_key_counts(chg)
    w = Window.partitionBy("topic").orderBy(F.desc("changes"), F.asc("id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "topic",
            F.col("rank").cast("int").alias("rank"),
            "id",
            "changes",
            (F.col("changes") / F.col("topic_changes")).alias("share"),
        )
    )


def heavy_hitters_approx(chg: DataFrame, share: float = 0.01, tracked: int = 16384) -> DataFrame:
    """Keys taking at least ``share`` of their topic's changes, from a
    bounded-memory frequent-items sketch per topic.

    ``approx_top_k`` keeps at most ``tracked`` counters per topic and task
    (a mergeable Misra-Gries style sketch), so memory does not grow with the
    number of keys; its count error is about 3.5 / ``tracked`` of the
    topic's changes (0.02% here). Keys are reported from three quarters of
    ``share``: every key at ``share`` is found and none below half of it.
    """
    most = int(1 / (share * 0.75)) + 1  # so many keys can reach that share at most
    if most > tracked:
        raise ValueError(f"a share of {share} needs at least {most} tracked keys")
    top = F.expr(f"approx_top_k(id, {most}, {tracked})")
    totals = chg.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    items = totals.select("topic", "n", F.explode("top").alias("item"))
    return items.where(F.col("item.count") >= F.col("n") * F.lit(share * 0.75)).select(
        "topic",
        F.col("item.item").alias("id"),
        F.col("item.count").cast("bigint").alias("est_changes"),
    )


def image_completeness_daily(chg: DataFrame, key: str = "id") -> DataFrame:
    """Per topic and commit day: updates without a ``before`` image and
    deletes whose ``before`` holds only the key.

    Both drop to zero once the source table sends full row images, so the
    day it switched shows directly.
    """
    before_keys = F.json_object_keys("before_json")
    key_only = F.coalesce((F.size(before_keys) == 1) & F.array_contains(before_keys, key), F.lit(False))
    op = F.col("op")
    return chg.groupBy("topic", day_of_ms(F.col("commit_ms")).alias("day")).agg(
        F.count_if(op == "u").alias("updates"),
        F.count_if((op == "u") & F.col("before_json").isNull()).alias("updates_without_before"),
        F.count_if(op == "d").alias("deletes"),
        F.count_if((op == "d") & key_only).alias("deletes_key_only"),
    )


def transactions(chg: DataFrame) -> DataFrame:
    """One row per source transaction: size, tables, log range, commit time."""
    return (
        chg.where(F.col("tx_id").isNotNull())
        .groupBy(F.col("tx_id"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.size(F.collect_set(F.struct("src_schema", "src_table"))).cast("int").alias("tables"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            F.max("commit_ms").alias("commit_ms"),
            F.array_sort(F.collect_set("op")).alias("ops"),
        )
    )


def image_fields(chg: DataFrame) -> DataFrame:
    """Top-level fields seen in ``after`` images per topic, first/last seen."""
    fields = chg.where(F.col("after_json").isNotNull()).select(
        "topic",
        "commit_ms",
        F.explode(F.array_distinct(F.json_object_keys("after_json"))).alias("field"),
    )
    return fields.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("images"),
        F.min("commit_ms").alias("first_ms"),
        F.max("commit_ms").alias("last_ms"),
    )


def field_changes(chg: DataFrame, topic: str = "shopdb.public.customers") -> DataFrame:
    """How often each field differs between ``before`` and ``after`` of
    updates carrying both images. A missing key equals JSON null."""
    both = chg.where(
        (F.col("topic") == topic)
        & (F.col("op") == "u")
        & F.col("before_json").startswith("{")
        & F.col("after_json").startswith("{")
    )
    # Values become VARIANT, whose JSON rendering has strings quoted, object
    # keys sorted and arrays in order. Numbers keep the way they were written.
    b = F.from_json("before_json", "map<string,variant>")
    a = F.from_json("after_json", "map<string,variant>")
    pairs = both.select(b.alias("b"), a.alias("a")).select(
        "b", "a", F.explode(F.array_union(F.map_keys("b"), F.map_keys("a"))).alias("field")
    )

    def canonical(m: str) -> F.Column:
        return F.coalesce(F.to_json(F.try_element_at(m, F.col("field"))), F.lit("null"))

    same = (canonical("b") == canonical("a")) | (by_value(canonical("b")) == by_value(canonical("a")))
    # Each counted update also contributes one row under a NULL field, which
    # carries the denominator through the same aggregation.
    marked = pairs.where(~same).select("field").unionByName(both.select(F.lit(None).cast("string").alias("field")))
    per_field = marked.groupBy("field").agg(F.count(F.lit(1)).alias("updates"))
    total = F.max(F.when(F.col("field").isNull(), F.col("updates"))).over(Window.partitionBy())
    return (
        per_field.withColumn("total", total)
        .where(F.col("field").isNotNull())
        .select("field", "updates", (F.col("updates") / F.col("total")).alias("share"))
    )


def arrival_lags(feed: DataFrame) -> DataFrame:
    """Per distinct record position: commit-to-arrival lag in milliseconds of
    kept records whose source commit time is an integer."""
    from changeflow.operators.feed_audit import distinct_positions

    kept = (
        classify(feed, "auto")
        .where(F.col("outcome") == "kept")
        .select("topic", "partition", "offset", "timestamp", "source_json")
    )
    lagged = with_source(kept).where(F.col("commit_ms").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        (epoch_ms(F.col("timestamp")) - F.col("commit_ms")).alias("lag_ms"),
    )
    return distinct_positions(lagged)


def lag_hourly(feed: DataFrame) -> DataFrame:
    """Per topic and arrival hour: changes, exact nearest-rank p50 and p99,
    and the maximum lag.

    Lags are first counted per distinct value, so each hour's ranking works
    on distinct lag values, not on every record; one window gives the
    running and total counts, one aggregation picks both percentiles.
    """
    lags = arrival_lags(feed).select("topic", hour_of(F.col("timestamp")).alias("hour"), "lag_ms")
    counts = lags.groupBy("topic", "hour", "lag_ms").agg(F.count(F.lit(1)).alias("n"))
    group = ["topic", "hour"]
    ordered = Window.partitionBy(*group).orderBy("lag_ms")
    ranked = counts.select(
        *group,
        "lag_ms",
        "n",
        F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(Window.partitionBy(*group)).alias("total"),
    )

    def nearest(p: float) -> F.Column:
        # Smallest lag with at least p of the hour's lags at or below it.
        return F.min(F.when(F.col("cum") >= F.ceil(F.col("total") * F.lit(p)), F.col("lag_ms")))

    return ranked.groupBy(*group).agg(
        F.sum("n").cast("bigint").alias("changes"),
        nearest(0.5).alias("p50_ms"),
        nearest(0.99).alias("p99_ms"),
        F.max("lag_ms").alias("max_ms"),
    )


def lag_percentiles_approx(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic over the whole feed: exact count and approximate p50, p90,
    p99 lag. The rank error is at most 1/``accuracy`` of the count."""
    lags = arrival_lags(feed)
    pct = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        lags.groupBy("topic")
        .agg(F.count(F.lit(1)).alias("changes"), pct.alias("p"))
        .select(
            "topic",
            "changes",
            F.col("p")[0].alias("p50_ms"),
            F.col("p")[1].alias("p90_ms"),
            F.col("p")[2].alias("p99_ms"),
        )
    )
