"""Shared pieces of the query plans: table names, defaults and folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.session import new_folder
from changeflow.sources.feed import read_feed, read_feed_stream, read_table, table_path

CUSTOMER_TOPIC = "shopdb.public.customers"
ADDRESSES_TOPIC = "shopdb.public.addresses"
PAYMENTS_TOPIC = "shopdb.billing.payments"
DAY_MS = 86_400_000
DEFAULT_PREFIX = "shopdb"
DEFAULT_INCLUDE = "public.customers"
#: Default moment for point-in-time state: 2026-11-05 00:00 UTC.
DEFAULT_AS_OF_MS = 1793836800000


def feed(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, table_path(base, "feed_messages"))


def feed_stream(spark: SparkSession, base: str) -> DataFrame:
    return read_feed_stream(spark, table_path(base, "feed_messages"))


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def run_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh output folder and its checkpoint for one run of a job."""
    root = new_folder(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def drain(*queries) -> None:
    """Wait for ``availableNow`` queries to finish; surface their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
