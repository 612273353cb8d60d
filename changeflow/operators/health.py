"""Connector health judged from recorded polls.

A poll records two calls: the service root (``service_http``) and the
connector status (``status_http`` and its ``body``, a document with the
connector state and its tasks). Two rule sets are evaluated per poll:

* all-tasks health: service up, status answered, connector and every task
  ``RUNNING``; the first failure is reported, an empty task list passes;
* first-task readiness: connector and the first task ``RUNNING``, missing
  states read ``UNKNOWN``, an empty task list fails.

A verdict depends only on its own poll, so both are projections and run
unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import has_key, one_object
from changeflow.functions.times import day_of

RUNNING = "RUNNING"
UNKNOWN = "UNKNOWN"

_DOC = "connector string, tasks string"


def _failed(code: Column) -> Column:
    return code.isNull() | (code >= 400)


def _tasks(tasks_text: Column) -> Column:
    """Task elements as (index, has_state, state, id) structs."""
    elements = F.from_json(tasks_text, "array<string>")
    return F.transform(
        elements,
        lambda e, i: F.struct(
            i.alias("index"),
            has_key(e, "state").alias("has_state"),
            F.get_json_object(e, "$.state").alias("state"),
            F.get_json_object(e, "$.id").try_cast("int").alias("id"),
        ),
    )


def verdicts(polls: DataFrame) -> DataFrame:
    """One row per poll: verdict (unavailable, status_call, malformed,
    connector, task or pass) with the offending task id and state."""
    body = F.col("body")
    doc = F.from_json(body, _DOC)
    conn = doc["connector"]
    tasks_text = doc["tasks"]
    whole = F.coalesce(one_object(body), F.lit(False))
    conn_state_present = conn.startswith("{") & has_key(conn, "state")
    conn_state = F.get_json_object(conn, "$.state")
    tasks_ok = tasks_text.startswith("[")
    bad_task = F.get(F.filter(_tasks(tasks_text), lambda t: ~t["has_state"] | ~t["state"].eqNullSafe(RUNNING)), 0)
    staged = polls.select(
        *polls.columns,
        F.inline(
            F.array(
                F.struct(
                    whole.alias("_whole"),
                    conn_state_present.alias("_has_state"),
                    conn_state.alias("_conn_state"),
                    tasks_ok.alias("_tasks_ok"),
                    F.when(tasks_ok, bad_task).alias("_bad"),
                )
            )
        ),
    )
    verdict = (
        F.when(_failed(F.col("service_http")), "unavailable")
        .when(_failed(F.col("status_http")), "status_call")
        .when(~F.col("_whole") | ~F.coalesce(F.col("_has_state"), F.lit(False)), "malformed")
        .when(~F.col("_conn_state").eqNullSafe(RUNNING), "connector")
        .when(~F.coalesce(F.col("_tasks_ok"), F.lit(False)), "malformed")
        .when(F.col("_bad").isNotNull() & ~F.col("_bad.has_state"), "malformed")
        .when(F.col("_bad").isNotNull(), "task")
        .otherwise("pass")
    )
    out = staged.select(
        "poll_id", "connector", "polled_at", verdict.alias("verdict"), "_conn_state", "_bad"
    )
    return out.select(
        "poll_id",
        "connector",
        "polled_at",
        "verdict",
        F.when(F.col("verdict") == "task", F.col("_bad.id")).cast("int").alias("task_id"),
        F.when(F.col("verdict") == "connector", F.col("_conn_state"))
        .when(F.col("verdict") == "task", F.col("_bad.state"))
        .alias("state"),
    )


def readiness(polls: DataFrame) -> DataFrame:
    """First-task readiness per poll, with the two states it looked at."""
    body = F.col("body")
    answered = ~_failed(F.col("status_http")) & F.coalesce(one_object(body), F.lit(False))
    conn_state = F.when(answered, F.get_json_object(body, "$.connector.state"))
    task_state = F.when(answered, F.get_json_object(body, "$.tasks[0].state"))
    up = ~_failed(F.col("service_http"))
    cs = F.when(up, F.coalesce(conn_state, F.lit(UNKNOWN)))
    ts = F.when(up, F.coalesce(task_state, F.lit(UNKNOWN)))
    verdict = F.when(~up, "unavailable").when((cs == RUNNING) & (ts == RUNNING), "pass").otherwise(
        "fail"
    )
    return polls.select(
        "poll_id",
        "connector",
        "polled_at",
        verdict.alias("verdict"),
        cs.alias("connector_state"),
        ts.alias("task_state"),
    )


def task_rows(polls: DataFrame) -> DataFrame:
    """One row per task per poll whose body is one object with a task array."""
    body = F.col("body")
    doc = F.from_json(body, _DOC)
    usable = polls.where(
        F.coalesce(one_object(body), F.lit(False)) & doc["tasks"].startswith("[")
    ).select(
        "poll_id",
        "connector",
        "polled_at",
        F.get_json_object(doc["connector"], "$.state").alias("connector_state"),
        F.from_json(doc["tasks"], "array<string>").alias("tasks"),
    )
    rows = usable.select(
        "poll_id", "connector", "polled_at", "connector_state",
        F.posexplode("tasks").alias("task_index", "task"),
    )
    return rows.select(
        "poll_id",
        "connector",
        "polled_at",
        "connector_state",
        F.col("task_index").cast("int").alias("task_index"),
        F.get_json_object("task", "$.id").try_cast("int").alias("task_id"),
        F.get_json_object("task", "$.state").alias("task_state"),
        F.get_json_object("task", "$.worker_id").alias("worker_id"),
        has_key(F.col("task"), "trace").alias("has_trace"),
    )


def uptime_daily(judged: DataFrame) -> DataFrame:
    """Per connector and UTC day: polls, passes, unavailable, pass ratio."""
    return (
        judged.groupBy("connector", day_of(F.col("polled_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_if(F.col("verdict") == "pass").alias("passed"),
            F.count_if(F.col("verdict") == "unavailable").alias("unavailable"),
        )
        .withColumn("pass_ratio", F.col("passed") / F.col("polls"))
    )


def latest_status(judged: DataFrame) -> DataFrame:
    """Per connector: the last poll's verdict and when it last passed."""
    last = F.max(F.struct("polled_at", "poll_id", "verdict"))
    return judged.groupBy("connector").agg(
        last.alias("last"),
        F.max(F.when(F.col("verdict") == "pass", F.col("polled_at"))).alias("last_pass_at"),
    ).select(
        "connector",
        F.col("last.poll_id").alias("poll_id"),
        F.col("last.polled_at").alias("polled_at"),
        F.col("last.verdict").alias("verdict"),
        "last_pass_at",
    )


def incidents(judged: DataFrame, parts: int | None = None) -> DataFrame:
    """Maximal runs of consecutive failing polls per connector.

    A failing poll belongs to the run that follows the connector's last
    passing poll before it; the run ends at the first passing poll after
    it. Both come from range-partitioned ordered scans, so a connector with
    most of the polls is still split over many tasks.
    """
    from changeflow.operators.ordered import with_following, with_prior_max

    order = ["polled_at", "poll_id"]
    base = judged.select(
        "connector",
        "poll_id",
        "polled_at",
        "verdict",
        F.when(F.col("verdict") == "pass", F.struct("polled_at", "poll_id")).alias("pass_mark"),
    )
    nxt = with_following(base, ["connector"], order, ["verdict", "polled_at"], parts=parts)
    marked = with_prior_max(nxt, ["connector"], order, "pass_mark", "run", parts=parts)
    failing = marked.where(F.col("verdict") != "pass")
    ended = F.when(F.col("next_verdict") == "pass", F.col("next_polled_at"))
    return failing.groupBy("connector", "run").agg(
        F.min(F.struct("polled_at", "poll_id", "verdict")).alias("first"),
        F.max(ended).alias("ended_at"),
        F.count(F.lit(1)).alias("failed_polls"),
        F.array_sort(F.collect_set("verdict")).alias("verdicts"),
    ).select(
        "connector",
        F.col("first.poll_id").alias("first_poll_id"),
        F.col("first.polled_at").alias("started_at"),
        "ended_at",
        "failed_polls",
        F.col("first.verdict").alias("first_verdict"),
        "verdicts",
    )


def task_failures(rows: DataFrame) -> DataFrame:
    """Per connector task: polls where it was not running, when, in which
    states, and how many carried a trace."""
    bad = rows.where(~F.col("task_state").eqNullSafe(RUNNING))
    return bad.groupBy("connector", "task_id").agg(
        F.count(F.lit(1)).alias("failed_polls"),
        F.min("polled_at").alias("first_failed_at"),
        F.max("polled_at").alias("last_failed_at"),
        F.array_sort(F.collect_set("task_state")).alias("states"),
        F.count_if(F.col("has_trace")).alias("traced_polls"),
    )
