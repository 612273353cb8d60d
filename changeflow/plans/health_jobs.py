"""Jobs judging connector health from recorded status polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import health
from changeflow.plans.common import drain, run_folders, table
from changeflow.schemas import POLLS
from changeflow.sources.feed import read_table_stream, table_path
from changeflow.streaming import jobs


def _polls(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "connector_polls")


def connector_health_check(spark: SparkSession, base: str) -> DataFrame:
    return health.verdicts(_polls(spark, base))


def connector_ready_check(spark: SparkSession, base: str) -> DataFrame:
    return health.readiness(_polls(spark, base))


def status_task_rows(spark: SparkSession, base: str) -> DataFrame:
    return health.task_rows(_polls(spark, base))


def connector_uptime_daily(spark: SparkSession, base: str) -> DataFrame:
    return health.uptime_daily(health.verdicts(_polls(spark, base)))


def connector_incidents(spark: SparkSession, base: str) -> DataFrame:
    return health.incidents(health.verdicts(_polls(spark, base)))


def latest_connector_status(spark: SparkSession, base: str) -> DataFrame:
    return health.latest_status(health.verdicts(_polls(spark, base)))


def task_failure_summary(spark: SparkSession, base: str) -> DataFrame:
    return health.task_failures(health.task_rows(_polls(spark, base)))


def stream_health_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts appended by a streaming query as polls arrive."""
    out, ckpt = run_folders(spark, "verdicts")
    polls = read_table_stream(spark, table_path(base, "connector_polls"), POLLS)
    drain(jobs.verdicts_to_parquet(polls, out, ckpt, True))
    return spark.read.parquet(out).select(
        "poll_id", "connector", "polled_at", "verdict", "task_id", "state"
    )
