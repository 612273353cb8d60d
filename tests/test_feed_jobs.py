"""Feed jobs against plain-Python statements of the same rules."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from changeflow.plans import feed_jobs
from tests import brute
from tests.feed_rules import judge

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def feed(base):
    return brute.load(base, "feed_messages")


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_outcome_counts_add_up(spark, base, feed):
    got = {r["topic"]: r for r in _rows(feed_jobs.feed_outcome_counts(spark, base))}
    want = brute.outcome_counts(feed)
    assert set(got) == set(want)
    for topic, row in got.items():
        w = want[topic]
        assert row["records"] == w["records"]
        assert row["tombstones"] == w["tombstone"]
        for o in ("kept", "bad_utf8", "bad_message", "bad_image", "bad_key"):
            assert row[o] == w[o], (topic, o)
        assert row["records"] == sum(row[k] for k in row if k not in ("topic", "records"))


def test_rejects_by_reason_hourly(spark, base, feed):
    want = Counter()
    for j in brute.judged_feed(feed):
        if j["outcome"].startswith("bad_"):
            hour = pd.Timestamp(j["rec"].timestamp).floor("h").tz_localize(None)
            want[(j["rec"].topic, hour, j["outcome"])] += 1
    got = {(g["topic"], pd.Timestamp(g["hour"]), g["reason"]): g["records"]
           for g in _rows(feed_jobs.rejects_by_reason_hourly(spark, base))}
    assert got == dict(want)


def test_bronze_rejects_and_backfill_partition_the_topic(spark, base, feed):
    topic = brute.CUSTOMERS
    rej = _rows(feed_jobs.bronze_rejects(spark, base))
    kept = feed_jobs.bronze_backfill(spark, base).count()
    sub = feed[feed.topic == topic]
    tombstones = int(sub.value.isna().sum())
    assert len(rej) + kept + tombstones == len(sub)
    want = Counter(judge(v, "wrapped")[0] for v in sub.value)
    assert Counter(r["reason"] for r in rej) == Counter(
        {k: v for k, v in want.items() if k.startswith("bad_")}
    )
    assert kept == want["kept"]


def test_partition_offsets(spark, base, feed):
    got = {(r["topic"], r["partition"]): r for r in _rows(feed_jobs.partition_offset_summary(spark, base))}
    for (topic, part), g in feed.groupby(["topic", "partition"]):
        r = got[(topic, part)]
        positions = g.offset.nunique()
        assert r["rows"] == len(g) and r["positions"] == positions
        assert r["missing"] == g.offset.max() - g.offset.min() + 1 - positions
        assert r["repeated"] == len(g) - positions


def test_dedupe_keeps_one_per_position(spark, base, feed):
    got = feed_jobs.dedupe_feed_records(spark, base)
    assert got.count() == len(feed.drop_duplicates(["topic", "partition", "offset"]))


def test_producer_retries(spark, base, feed):
    pos = feed.drop_duplicates(["topic", "partition", "offset"])
    pos = pos[pos.value.notna()]
    groups = defaultdict(list)
    for r in pos.itertuples(index=False):
        groups[(r.topic, r.partition, r.key, r.value)].append(r)
    want = set()
    for (topic, part, _, _), rs in groups.items():
        if len(rs) >= 2:
            ts = [pd.Timestamp(r.timestamp).value for r in rs]
            offs = [r.offset for r in rs]
            want.add((topic, part, min(offs), max(offs), len(rs), (max(ts) - min(ts)) // 1_000_000))
    got = {tuple(r.values()) for r in _rows(feed_jobs.producer_retry_duplicates(spark, base))}
    assert got == want


def _positions(feed):
    return feed.drop_duplicates(["topic", "partition", "offset"])


def test_orphan_tombstones(spark, base, feed):
    pos = _positions(feed)
    at = {(r.topic, r.partition, r.offset): r for r in pos.itertuples(index=False)}
    want = set()
    for r in pos.itertuples(index=False):
        if r.value is not None:
            continue
        prev = at.get((r.topic, r.partition, r.offset - 1))
        ok = False
        if prev is not None and prev.value is not None:
            outcome, env = judge(prev.value, "auto")
            ok = outcome == "kept" and env["op"] == "d" and prev.key == r.key
        if not ok:
            want.add((r.topic, r.partition, r.offset, r.key))
    got = {(r["topic"], r["partition"], r["offset"], r["key"]) for r in
           _rows(feed_jobs.orphan_tombstones(spark, base))}
    assert got == want


def test_envelope_modes(spark, base, feed):
    want = defaultdict(Counter)
    for r in feed.itertuples(index=False):
        hour = pd.Timestamp(r.timestamp).floor("h").tz_localize(None)
        if r.value is None:
            kind = "tombstones"
        else:
            try:
                root = json.loads(bytes(r.value).decode("utf-8"))
                kind = ("wrapped" if "payload" in root else "bare") if isinstance(root, dict) else "unreadable"
            except (UnicodeDecodeError, ValueError):
                kind = "unreadable"
        want[(r.topic, hour)][kind] += 1
    got = _rows(feed_jobs.envelope_mode_by_hour(spark, base))
    assert len(got) == len(want)
    for g in got:
        w = want[(g["topic"], pd.Timestamp(g["hour"]))]
        assert all(g[k] == w[k] for k in ("wrapped", "bare", "tombstones", "unreadable")), g


def test_compacted_view(spark, base, feed):
    pos = _positions(feed)
    pos = pos[pos.key.notna()]
    last = {}
    for r in pos.itertuples(index=False):
        k = (r.topic, r.partition, r.key)
        if k not in last or r.offset > last[k].offset:
            last[k] = r
    want = {(k[0], k[1], k[2], r.offset, r.value) for k, r in last.items() if r.value is not None}
    got = {tuple(r.values()) for r in _rows(feed_jobs.compacted_topic_view(spark, base))}
    assert got == want


def _key_id(key):
    try:
        root = json.loads(bytes(key).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(root, dict):
        return None
    holder = root["payload"] if "payload" in root else root
    if not isinstance(holder, dict):
        return None
    return brute._int(holder.get("id"))


def test_key_envelope_mismatch(spark, base, feed):
    want = set()
    for r in _positions(feed).itertuples(index=False):
        if r.key is None:
            continue
        outcome, env = judge(r.value, "auto")
        if outcome != "kept":
            continue
        kid = _key_id(r.key)
        if kid != env["id"]:
            want.add((r.topic, r.partition, r.offset, kid, env["id"]))
    got = {tuple(r.values()) for r in _rows(feed_jobs.key_envelope_mismatch(spark, base))}
    assert got == want


def test_late_changes(spark, base, feed):
    pos = _positions(feed).sort_values("offset")
    best = {}
    want = set()
    for r in pos.itertuples(index=False):
        outcome, env = judge(r.value, "auto")
        if outcome != "kept" or env["id"] is None:
            continue
        src = brute._source(env["source_json"])
        lsn = brute._int(src.get("lsn"))
        if lsn is None:
            continue
        ts = brute._int(src.get("ts_ms"))
        k = (r.topic, r.partition, env["id"])
        prior = best.get(k)
        if prior is not None and lsn < prior[0]:
            behind = None if prior[1] is None or ts is None else prior[1] - ts
            want.add((r.topic, r.partition, r.offset, env["id"], lsn, prior[0], behind))
        if prior is None or (lsn, ts if ts is not None else -math.inf) > (prior[0], prior[1] if prior[1] is not None else -math.inf):
            best[k] = (lsn, ts)
    got = {tuple(r.values()) for r in _rows(feed_jobs.late_changes(spark, base))}
    assert got == want


def _lags(feed):
    out = defaultdict(list)
    for r in _positions(feed).itertuples(index=False):
        outcome, env = judge(r.value, "auto")
        if outcome != "kept":
            continue
        ts = brute._int(brute._source(env["source_json"]).get("ts_ms"))
        if ts is None:
            continue
        out[r.topic, pd.Timestamp(r.timestamp).floor("h").tz_localize(None)].append(brute._ms(r.timestamp) - ts)
    return out


def test_end_to_end_lag(spark, base, feed):
    want = _lags(feed)
    got = _rows(feed_jobs.end_to_end_lag(spark, base))
    assert len(got) == len(want)
    for g in got:
        lags = want[(g["topic"], pd.Timestamp(g["hour"]))]
        assert g["changes"] == len(lags)
        assert g["p50_ms"] == brute.nearest_rank(lags, 0.5)
        assert g["p99_ms"] == brute.nearest_rank(lags, 0.99)
        assert g["max_ms"] == max(lags)


def test_lag_percentiles_within_rank_error(spark, base, feed):
    per_topic = defaultdict(list)
    for (topic, _), lags in _lags(feed).items():
        per_topic[topic].extend(lags)
    for g in _rows(feed_jobs.lag_percentiles_approx(spark, base)):
        lags = sorted(per_topic[g["topic"]])
        n = len(lags)
        assert g["changes"] == n
        for p, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            exact = max(math.ceil(p * n), 1)
            tol = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(lags) if v == g[col]]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= tol


def _hour(ms):
    return None if ms is None else pd.Timestamp(ms // 3_600_000 * 3_600_000, unit="ms")


def test_change_counts_hourly(spark, base, feed):
    chg = brute.feed_changes(feed)
    want = defaultdict(list)
    for c in chg.values():
        want[(c["topic"], _hour(c["commit_ms"]), c["op"])].append(c["id"])
    for fn in (feed_jobs.change_counts_hourly, feed_jobs.stream_change_counts):
        got = _rows(fn(spark, base))
        assert len(got) == len(want)
        for g in got:
            ids = want[(g["topic"], None if g["hour"] is None else pd.Timestamp(g["hour"]), g["op"])]
            assert (g["changes"], g["distinct_ids"]) == (len(ids), len(set(ids)))


def test_hot_keys_and_heavy_hitters(spark, base, feed):
    chg = brute.feed_changes(feed)
    per = defaultdict(Counter)
    for c in chg.values():
        per[c["topic"]][c["id"]] += 1
    got = _rows(feed_jobs.hot_keys_top_k(spark, base))
    for topic, counts in per.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        total = sum(counts.values())
        mine = sorted((g for g in got if g["topic"] == topic), key=lambda g: g["rank"])
        assert [(g["id"], g["changes"]) for g in mine] == ranked
        assert all(abs(g["share"] - g["changes"] / total) < 1e-12 for g in mine)
    heavy = _rows(feed_jobs.heavy_hitter_keys_approx(spark, base))
    for topic, counts in per.items():
        total = sum(counts.values())
        mine = {g["id"]: g["est_changes"] for g in heavy if g["topic"] == topic}
        for i, n in counts.items():
            if n >= 0.01 * total:
                assert i in mine
        for i, est in mine.items():
            assert counts[i] >= 0.005 * total
            assert abs(est - counts[i]) <= 0.005 * total


def test_distinct_keys_approx(spark, base, feed):
    chg = brute.feed_changes(feed)
    want = defaultdict(set)
    for c in chg.values():
        day = None if c["commit_ms"] is None else pd.Timestamp(c["commit_ms"], unit="ms").date()
        want[(c["topic"], day)].add(c["id"])
    got = _rows(feed_jobs.distinct_changed_keys_approx(spark, base))
    assert len(got) == len(want)
    close = 0
    for g in got:
        exact = len(want[(g["topic"], g["day"])])
        assert abs(g["approx_ids"] - exact) <= 0.05 * exact
        close += abs(g["approx_ids"] - exact) <= 0.02 * exact
    assert close >= 0.95 * len(got)


def test_transactions(spark, base, feed):
    chg = brute.feed_changes(feed)
    tx = defaultdict(list)
    for c in chg.values():
        if c["tx_id"] is not None:
            tx[c["tx_id"]].append(c)
    got = {r["tx_id"]: r for r in _rows(feed_jobs.transaction_summary(spark, base))}
    assert set(got) == set(tx)
    for t, cs in tx.items():
        g = got[t]
        assert g["changes"] == len(cs)
        assert g["tables"] == len({(c["schema"], c["table"]) for c in cs})
        assert g["first_lsn"] == min(c["lsn"] for c in cs)
        assert g["ops"] == sorted({c["op"] for c in cs})


def test_image_schema_drift(spark, base, feed):
    chg = brute.feed_changes(feed)
    want = defaultdict(list)
    for c in chg.values():
        if c["after_json"] is None:
            continue
        for f in json.loads(c["after_json"]):
            want[(c["topic"], f)].append(c["commit_ms"])
    got = _rows(feed_jobs.image_schema_drift(spark, base))
    assert {(g["topic"], g["field"]) for g in got} == set(want)
    for g in got:
        ms = want[(g["topic"], g["field"])]
        assert g["images"] == len(ms)


def test_field_change_counts(spark, base, feed):
    chg = brute.feed_changes(feed)
    counted = 0
    per = Counter()
    for c in chg.values():
        if c["topic"] != brute.CUSTOMERS or c["op"] != "u":
            continue
        if c["before_json"] is None or c["after_json"] is None:
            continue
        b, a = json.loads(c["before_json"]), json.loads(c["after_json"])
        counted += 1
        for f in set(b) | set(a):
            if b.get(f) != a.get(f):
                per[f] += 1
    got = {g["field"]: g for g in _rows(feed_jobs.field_change_counts(spark, base))}
    assert {f: g["updates"] for f, g in got.items()} == dict(per)
    for f, g in got.items():
        assert abs(g["share"] - per[f] / counted) < 1e-12


def test_current_state_all_topics(spark, base, feed):
    want = brute.current_state(brute.feed_changes(feed))
    got = _rows(feed_jobs.current_state_all_topics(spark, base))
    assert {(g["topic"], g["id"]): (g["op"], g["lsn"]) for g in got} == {
        k: (v["op"], v["lsn"]) for k, v in want.items()
    }


def test_image_completeness_daily(spark, base, feed):
    chg = brute.feed_changes(feed)
    want = defaultdict(Counter)
    for c in chg.values():
        day = None if c["commit_ms"] is None else pd.Timestamp(c["commit_ms"], unit="ms").date()
        w = want[(c["topic"], day)]
        w["n"] += 1
        if c["op"] == "u":
            w["updates"] += 1
            w["updates_without_before"] += c["before_json"] is None
        if c["op"] == "d":
            w["deletes"] += 1
            before = json.loads(c["before_json"]) if c["before_json"] else None
            w["deletes_key_only"] += isinstance(before, dict) and list(before) == ["id"]
    got = _rows(feed_jobs.image_completeness_daily(spark, base))
    assert len(got) == len(want)
    for g in got:
        w = want[(g["topic"], g["day"])]
        for k in ("updates", "updates_without_before", "deletes", "deletes_key_only"):
            assert g[k] == w[k], (g, k)


def test_replay_ranges_add_up(spark, small):
    records = spark.read.parquet(f"{small}/feed_messages.parquet").where("topic = 'shopdb.public.customers'")
    ends = {r[0]: (r[1], r[2]) for r in records.groupBy("partition").agg(F.min("offset"), F.max("offset")).collect()}
    replay = lambda ranges: sorted(map(str, feed_jobs.replay_from_offsets(spark, small, ranges=ranges).collect()))
    whole = replay({p: (low, None) for p, (low, _) in ends.items()})
    middle = {p: (low + high) // 2 for p, (low, high) in ends.items()}
    assert whole == sorted(replay({p: (ends[p][0], m) for p, m in middle.items()}) + replay({p: (m, None) for p, m in middle.items()}))
    assert len(whole) == feed_jobs.bronze_auto_envelope(spark, small).count()
    assert 0 < feed_jobs.replay_from_offsets(spark, small).count() < len(whole)
