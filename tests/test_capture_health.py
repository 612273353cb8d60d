"""Capture and health jobs against plain-Python statements of their rules."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pandas as pd
import pytest

from changeflow.operators import health
from changeflow.plans import health_jobs
from tests import brute

FOLDERS = ["sf0.01", "odd"]
FIELDS = ["id", "name", "email", "country", "status", "balance_cents", "tags", "notes", "prefs",
          "updated_at"]


@pytest.fixture(scope="module", params=FOLDERS)
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _image(row) -> dict:
    out = {}
    for f in FIELDS:
        v = getattr(row, f)
        if f == "tags":
            v = None if v is None else list(v)
        elif f == "updated_at":
            v = int(pd.Timestamp(v).value // 1000)
        elif isinstance(v, float) and pd.isna(v):
            v = None
        elif f in ("id", "balance_cents") and v is not None:
            v = int(v)
        out[f] = v
    return out


def _versions(base):
    ex = brute.load(base, "customer_versions")
    per = defaultdict(dict)
    for r in ex.itertuples(index=False):
        per[int(r.version)].setdefault(int(r.id), _image(r))
    return per


def _diff(per):
    out = {}
    for v in sorted(per):
        if v - 1 not in per:
            continue
        a, b = per[v - 1], per[v]
        for i in set(a) | set(b):
            if i not in a:
                out[(v, i)] = ("c", None, b[i])
            elif i not in b:
                out[(v, i)] = ("d", a[i], None)
            elif a[i] != b[i]:
                out[(v, i)] = ("u", a[i], b[i])
    return out


def _load(text):
    return None if text is None else json.loads(text)


def test_health_verdicts(spark, base):
    polls = brute.load(base, "connector_polls")
    want = {int(p.poll_id): brute.verdict(p) for p in polls.itertuples(index=False)}
    got = _rows(health_jobs.connector_health_check(spark, base))
    assert {g["poll_id"]: (g["verdict"], g["task_id"], g["state"]) for g in got} == want
    streamed = _rows(health_jobs.stream_health_verdicts(spark, base))
    assert sorted(g["poll_id"] for g in streamed) == sorted(want)


def _ready(p):
    if pd.isna(p.service_http) or p.service_http >= 400:
        return ("unavailable", None, None)
    doc = None
    if not (pd.isna(p.status_http) or p.status_http >= 400) and p.body is not None:
        try:
            doc = json.loads(p.body)
        except ValueError:
            doc = None
    cs = ts = None
    if isinstance(doc, dict):
        conn = doc.get("connector")
        cs = conn.get("state") if isinstance(conn, dict) else None
        tasks = doc.get("tasks")
        if isinstance(tasks, list) and tasks and isinstance(tasks[0], dict):
            ts = tasks[0].get("state")
    cs = "UNKNOWN" if cs is None else cs
    ts = "UNKNOWN" if ts is None else ts
    return ("pass" if cs == "RUNNING" and ts == "RUNNING" else "fail", cs, ts)


def test_readiness(spark, base):
    polls = brute.load(base, "connector_polls")
    want = {int(p.poll_id): _ready(p) for p in polls.itertuples(index=False)}
    got = _rows(health_jobs.connector_ready_check(spark, base))
    assert {g["poll_id"]: (g["verdict"], g["connector_state"], g["task_state"]) for g in got} == want


def test_incidents_and_latest(spark, base):
    polls = brute.load(base, "connector_polls")
    judged = sorted(((p.connector, pd.Timestamp(p.polled_at), int(p.poll_id), brute.verdict(p)[0])
                     for p in polls.itertuples(index=False)))
    want = {}
    open_run = {}
    for conn, at, pid, v in judged:
        run = open_run.get(conn)
        if v == "pass":
            if run:
                run["ended_at"] = at
                open_run[conn] = None
            continue
        if not run:
            run = {"first": pid, "started": at, "ended_at": None, "n": 0, "verdicts": set(), "fv": v}
            open_run[conn] = run
            want[(conn, pid)] = run
        run["n"] += 1
        run["verdicts"].add(v)
    got = _rows(health_jobs.connector_incidents(spark, base))
    assert {(g["connector"], g["first_poll_id"]) for g in got} == set(want)
    for g in got:
        w = want[(g["connector"], g["first_poll_id"])]
        assert g["failed_polls"] == w["n"] and g["first_verdict"] == w["fv"]
        assert g["verdicts"] == sorted(w["verdicts"])
        ended = None if w["ended_at"] is None else w["ended_at"].tz_localize(None).to_pydatetime()
        assert g["ended_at"] == ended
    latest = {g["connector"]: g for g in _rows(health_jobs.latest_connector_status(spark, base))}
    for conn in {j[0] for j in judged}:
        last = max((j for j in judged if j[0] == conn), key=lambda j: (j[1], j[2]))
        assert latest[conn]["poll_id"] == last[2] and latest[conn]["verdict"] == last[3]


def test_task_rows_and_failures(spark, base):
    polls = brute.load(base, "connector_polls")
    want = []
    for p in polls.itertuples(index=False):
        try:
            doc = json.loads(p.body) if p.body is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("tasks"), list):
            continue
        for i, t in enumerate(doc["tasks"]):
            want.append((int(p.poll_id), i))
    got = _rows(health_jobs.status_task_rows(spark, base))
    assert sorted((g["poll_id"], g["task_index"]) for g in got) == sorted(want)
    failures = _rows(health_jobs.task_failure_summary(spark, base))
    bad = [g for g in got if g["task_state"] != "RUNNING"]
    assert sum(f["failed_polls"] for f in failures) == len(bad)


def test_poll_body_with_text_behind_it_is_malformed(spark):
    healthy = '{"connector":{"state":"RUNNING"},"tasks":[{"id":0,"state":"RUNNING"}]}'
    # Made-up bodies: whole, and with text that closes an array around them.
    bodies = [healthy, healthy + ",0] junk", healthy + "] junk", healthy + " {}"]
    polls = spark.createDataFrame(
        [(i, "c", None, 200, 200, body) for i, body in enumerate(bodies)],
        "poll_id long, connector string, polled_at timestamp, service_http int, status_http int, body string",
    )
    assert [r.verdict for r in health.verdicts(polls).orderBy("poll_id").collect()] == ["pass"] + ["malformed"] * 3
