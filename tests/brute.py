"""Plain-Python statements of the jobs, for comparison in tests.

Everything here works row by row on pandas frames loaded from the same
Parquet tables, with ``json.loads`` for parsing; it shares no code with the
library, so agreement means the Spark plans compute what the rules say.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq

from tests.feed_rules import judge

OPS = {"c", "u", "d", "r"}
CUSTOMERS = "shopdb.public.customers"


def load(base: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{base}/{name}.parquet").to_pandas()


def _ms(ts) -> int:
    return int(pd.Timestamp(ts).value // 1_000_000)


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _source(src_json):
    if src_json is None:
        return {}
    try:
        src = json.loads(src_json)
    except ValueError:
        return {}
    return src if isinstance(src, dict) else {}


def judged_feed(feed: pd.DataFrame, mode: str = "auto") -> list[dict]:
    out = []
    for r in feed.itertuples(index=False):
        outcome, env = judge(r.value, mode)
        out.append({"rec": r, "outcome": outcome, "env": env})
    return out


def outcome_counts(feed):
    counts = defaultdict(Counter)
    for j in judged_feed(feed):
        counts[j["rec"].topic][j["outcome"]] += 1
        counts[j["rec"].topic]["records"] += 1
    return counts


#: Ids touched by rows that share a (topic, lsn) but differ; which of them is
#: kept is left open, so tests leave those ids out of exact comparisons.
CONFLICTED: set = set()


def changes_of(rows):
    """rows: iterable of (topic, env) -> {(topic, lsn): change dict} keeping
    the first of each (topic, lsn)."""
    seen = {}
    for topic, env, extra in rows:
        if env is None or env["id"] is None or env["op"] not in OPS:
            continue
        src = _source(env["source_json"])
        lsn = _int(src.get("lsn"))
        key = (topic, lsn)
        if key in seen:
            other = seen[key]
            if (other["id"], other["op"], other["after_json"]) != (env["id"], env["op"], env["after_json"]):
                CONFLICTED.update({(topic, other["id"]), (topic, env["id"])})
            continue
        seen[key] = {
            "topic": topic,
            "id": env["id"],
            "op": env["op"],
            "lsn": lsn,
            "commit_ms": _int(src.get("ts_ms")),
            "tx_id": _int(src.get("txId")),
            "schema": src.get("schema"),
            "table": src.get("table"),
            "before_json": env["before_json"],
            "after_json": env["after_json"],
            **extra,
        }
    return seen


def feed_changes(feed):
    judged = judged_feed(feed)
    return changes_of(
        (j["rec"].topic, j["env"], {}) for j in judged if j["outcome"] == "kept"
    )


def customer_changes(bronze: pd.DataFrame, feed: pd.DataFrame):
    rows = []
    for r in bronze.itertuples(index=False):
        env = {
            "id": None if pd.isna(r.id) else int(r.id),
            "op": r.op,
            "before_json": r.before_json,
            "after_json": r.after_json,
            "source_json": r.source_json,
        }
        rows.append((None, env, {}))
    for j in judged_feed(feed[feed.topic == CUSTOMERS]):
        if j["outcome"] == "kept":
            rows.append((None, j["env"], {}))
    return changes_of(rows)


def current_state(chg: dict, at_ms=None):
    best = {}
    for c in chg.values():
        if at_ms is not None and (c["commit_ms"] is None or c["commit_ms"] > at_ms):
            continue
        k = (c["topic"], c["id"])
        if k not in best or (c["lsn"] or -math.inf) > (best[k]["lsn"] or -math.inf):
            best[k] = c
    return {k: v for k, v in best.items() if v["op"] != "d"}


def nearest_rank(values, p):
    values = sorted(values)
    n = len(values)
    need = math.ceil(p * n)
    return values[max(need, 1) - 1]


def verdict(poll) -> tuple:
    """(verdict, task_id, state) of the all-tasks rule for one poll."""
    sh, st, body = poll.service_http, poll.status_http, poll.body
    if pd.isna(sh) or sh >= 400:
        return ("unavailable", None, None)
    if pd.isna(st) or st >= 400:
        return ("status_call", None, None)
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return ("malformed", None, None)
    conn = doc.get("connector")
    if not isinstance(conn, dict) or "state" not in conn:
        return ("malformed", None, None)
    if conn["state"] != "RUNNING":
        return ("connector", None, conn["state"])
    tasks = doc.get("tasks")
    if not isinstance(tasks, list):
        return ("malformed", None, None)
    for t in tasks:
        if not isinstance(t, dict) or "state" not in t:
            return ("malformed", None, None)
        if t["state"] != "RUNNING":
            return ("task", t.get("id"), t["state"])
    return ("pass", None, None)
