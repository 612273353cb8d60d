"""Jobs that apply the customer change history: state, history, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import deltas, history, refill, related, state, state_table, typed_tables, undo
from changeflow.operators.bronze import of_topic, to_bronze
from changeflow.operators.changes import changes as distinct_changes
from changeflow.operators.changes import feed_changes
from changeflow.session import new_folder
from changeflow.plans.common import (
    ADDRESSES_TOPIC,
    CUSTOMER_TOPIC,
    DAY_MS,
    DEFAULT_AS_OF_MS,
    PAYMENTS_TOPIC,
    drain,
    feed,
    feed_stream,
    run_folders,
    table,
)
from changeflow.schemas import BRONZE_COLUMNS
from changeflow.streaming import jobs


def _history(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "bronze_customers")


def customer_changes(spark: SparkSession, base: str) -> DataFrame:
    return state.customer_changes(_history(spark, base), feed(spark, base), CUSTOMER_TOPIC)


def current_customer_state(spark: SparkSession, base: str) -> DataFrame:
    """Upsert all customer changes into a keyed state table, which a later run can
    merge new changes into. Changes that share an lsn count once, also between the
    history and the feed."""
    out, _ = run_folders(spark, "customer-state")
    state_table.merge_into(spark, out, customer_changes(spark, base))
    return state_table.read_live(spark, out)


def customer_state_as_of(spark: SparkSession, base: str, at_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    return state.state_as_of(customer_changes(spark, base), at_ms)


def customer_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    return state.history_scd2(customer_changes(spark, base))


def deleted_customers(spark: SparkSession, base: str) -> DataFrame:
    return state.deleted(customer_changes(spark, base))


def typed_customer_changes(spark: SparkSession, base: str) -> DataFrame:
    return state.typed_changes(customer_changes(spark, base))


def bronze_dedupe(spark: SparkSession, base: str) -> DataFrame:
    return state.bronze_dedupe(_history(spark, base)).select(*BRONZE_COLUMNS)


def bronze_quality_daily(spark: SparkSession, base: str) -> DataFrame:
    return state.bronze_quality_daily(_history(spark, base))


def state_merge_batches(spark: SparkSession, base: str) -> DataFrame:
    """Merge the history (delivery 0) and each feed day (1..7) one after
    another into a keyed state written after every step; report each step."""
    folder, _ = run_folders(spark, "merge-steps")
    deliveries = state.delivered_changes(_history(spark, base), feed(spark, base), CUSTOMER_TOPIC)
    return state.merge_in_steps(deliveries, folder).select(
        F.col("delivery").cast("int").alias("delivery"),
        F.col("live_ids").cast("bigint").alias("live_ids"),
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("removed").cast("bigint").alias("removed"),
        F.col("updated").cast("bigint").alias("updated"),
    )


def snapshot_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return state.reconcile(table(spark, base, "customer_versions"), customer_changes(spark, base))


def stream_current_state(spark: SparkSession, base: str) -> DataFrame:
    """Seed the table from the bronze history, then keep it current from the
    streamed feed; returns the final table."""
    out, ckpt = run_folders(spark, "current-state")
    seed = distinct_changes(_history(spark, base), by=())
    live = to_bronze(of_topic(feed_stream(spark, base), CUSTOMER_TOPIC), "auto")
    from changeflow.operators.changes import ROW_OPS, with_source

    stream_changes = with_source(
        live.where(F.col("id").isNotNull() & F.col("op").isin(*ROW_OPS))
    )
    drain(jobs.current_state_stream(seed, stream_changes, out, ckpt, True))
    return jobs.read_current_state(spark, out)


def erase_deleted_customers(spark: SparkSession, base: str) -> DataFrame:
    """Store the customer history as a table and erase the data of deleted customers from it."""
    folder = new_folder(spark, "history")
    name = f"customer_history_{folder[-32:]}"
    history.create(spark, name, f"{folder}/stored", _history(spark, base))
    history.erase(spark, name, f"{folder}/erased", deleted_customers(spark, base))
    return history.read(spark, name).drop("day")


def payments_with_customer(spark: SparkSession, base: str) -> DataFrame:
    """Each payment change beside its customer as of that moment."""
    payments = of_topic(feed(spark, base), PAYMENTS_TOPIC)
    return related.payments_with_customer(payments, customer_changes(spark, base))


def orphaned_child_rows(spark: SparkSession, base: str) -> DataFrame:
    """Addresses and payments that joins with the customer table lose."""
    children = feed(spark, base).where(F.col("topic").isin(ADDRESSES_TOPIC, PAYMENTS_TOPIC))
    return related.orphans(state.current_state(feed_changes(children), ("topic", "id")), customer_changes(spark, base))


def warehouse_delta(
    spark: SparkSession, base: str, last_ms: int = DEFAULT_AS_OF_MS, next_ms: int = DEFAULT_AS_OF_MS + DAY_MS
) -> DataFrame:
    """What a warehouse loaded at ``last_ms`` has to change to be as of ``next_ms``."""
    return deltas.net_change(customer_changes(spark, base), last_ms, next_ms)


def customer_base_daily(
    spark: SparkSession, base: str, first: str = "2026-09-07", last: str = "2026-11-08"
) -> DataFrame:
    """Customers and their balance per status at the end of each day."""
    return deltas.base_daily(customer_changes(spark, base), first, last)


def customer_overview(spark: SparkSession, base: str) -> DataFrame:
    """Current customers with their addresses and payment totals."""
    rows = feed(spark, base)
    current = lambda topic: state.current_state(feed_changes(of_topic(rows, topic)))
    return related.customer_overview(
        state.current_state(customer_changes(spark, base)), current(ADDRESSES_TOPIC), current(PAYMENTS_TOPIC)
    )


def undo_faulty_changes(
    spark: SparkSession, base: str, from_ms: int = 1793955600000, to_ms: int = 1793966400000
) -> DataFrame:
    """What to write to take back the customer changes of 6 November 2026, 09:00 to 12:00 UTC."""
    return undo.undo_period(customer_changes(spark, base), from_ms, to_ms)


def topic_refill(spark: SparkSession, base: str, partitions: int = 3) -> DataFrame:
    """Write the whole customer history as messages of its topic, and read them back."""
    folder = new_folder(spark, "refill")
    refill.refill(customer_changes(spark, base), CUSTOMER_TOPIC, partitions).write.parquet(folder)
    return spark.read.parquet(folder).select(
        "partition", "offset", "lsn", F.col("value").isNull().alias("tombstone"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def publish_typed_tables(spark: SparkSession, base: str) -> DataFrame:
    """Publish the current rows of every topic as typed tables, and describe their columns."""
    rows = state.current_state(feed_changes(feed(spark, base)), ("topic", "id"))
    return typed_tables.publish(spark, rows, new_folder(spark, "published"))


# SQL statements (DuckDB) of the results that plain SQL can state.

_EMPTY_BRONZE_ROW = (
    "id IS NULL AND before_json IS NULL AND after_json IS NULL AND source_json IS NULL "
    "AND op IS NULL AND ts_ms IS NULL AND ts_us IS NULL AND ts_ns IS NULL"
)

BRONZE_DEDUPE_SQL = f"""
SELECT DISTINCT id, before_json, after_json, source_json, op, ts_ms, ts_us, ts_ns
FROM bronze_customers
WHERE NOT ({_EMPTY_BRONZE_ROW})
"""

BRONZE_QUALITY_DAILY_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(ts_us / 86400000000) AS INTEGER) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE {_EMPTY_BRONZE_ROW}) AS empty_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_id_rows,
       count(DISTINCT (id, before_json, after_json, source_json, op, ts_ms, ts_us, ts_ns))
         AS distinct_rows,
       count(*) FILTER (WHERE op IS NOT NULL AND op NOT IN ('c', 'u', 'd', 'r')) AS other_ops
FROM bronze_customers
GROUP BY 1
"""
