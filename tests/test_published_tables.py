"""Overview, undo, refill and typed tables against plain-Python statements of their rules."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from changeflow.operators.bronze import to_bronze
from changeflow.operators.deltas import canonical_json
from changeflow.operators.related import customer_overview
from changeflow.operators.undo import undo_period
from changeflow.plans import state_jobs
from tests import brute
from tests.test_related_and_deltas import ADDRESSES, PAYMENTS, _image, _text

CHANGE = "id long, lsn long, op string, commit_ms long, after_json string"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def customers(base):
    return brute.customer_changes(brute.load(base, "bronze_customers"), brute.load(base, "feed_messages"))


@pytest.fixture(scope="module")
def feed(base):
    return brute.feed_changes(brute.load(base, "feed_messages"))


def _open(i):
    return any(known == i for _, known in brute.CONFLICTED)


def test_overview(spark, base, customers, feed):
    first_null = lambda x: tuple((v is not None, v or "") for v in x)
    homes, paid = defaultdict(list), defaultdict(list)
    for (topic, _), change in brute.current_state(feed).items():
        if topic in (ADDRESSES, PAYMENTS):
            (homes if topic == ADDRESSES else paid)[brute._int(_image(change).get("customer_id"))].append(change)
    want = {}
    for (_, i), change in brute.current_state(customers).items():
        image, groups = _image(change), defaultdict(list)
        for payment in paid[i]:
            p = _image(payment)
            groups[_text(p.get("currency")), _text(p.get("state"))].append(brute._int(p.get("amount_cents")))
        times = [p["commit_ms"] for p in paid[i] if p["commit_ms"] is not None]
        known = lambda amounts: [a for a in amounts if a is not None]
        want[i] = (
            *(_text(image.get(f)) for f in ("name", "email", "country", "status")), brute._int(image.get("balance_cents")),
            len(homes[i]), sorted({c for c in (_text(_image(h).get("city")) for h in homes[i]) if c is not None}),
            len(paid[i]), max(times, default=None),
            [(*k, len(groups[k]), sum(known(groups[k])) if known(groups[k]) else None) for k in sorted(groups, key=first_null)],
        )
    rows = state_jobs.customer_overview(spark, base).collect()
    got = {r.id: (*r[1:-1], [tuple(t) for t in r.totals]) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys() and any(r.payments and r.addresses for r in rows)
    assert not [i for i in got if got[i] != want[i] and not _open(i)]


def test_overview_of_empty_tables(spark):
    none = spark.createDataFrame([], CHANGE)
    one = spark.createDataFrame([(1, 1, "c", 1, None)], CHANGE)
    assert customer_overview(none, one, one).isEmpty()
    row = customer_overview(one, none, one).first()
    assert (row.addresses, row.cities, row.payments, row.totals) == (0, [], 0, [])


def _undone(old, bad, now):
    """Expected ``(op, image, kept fields)``, or None where the period altered nothing."""
    fields = sorted({*(old or {}), *(bad or {}), *(now or {})})
    get = lambda row, f: (row or {}).get(f)
    changed = [f for f in fields if get(old, f) != get(bad, f)]
    if (old is None) == (bad is None) and not changed:
        return None
    if bad is None:
        return ("c", old, []) if now is None else (None, None, [])
    if old is None:
        same = now is not None and all(get(now, f) == get(bad, f) for f in fields)
        return ("d" if same else None, None, [])
    if now is None:
        return (None, None, [])
    back = [f for f in changed if get(now, f) == get(bad, f)]
    image = {f: v for f, v in now.items() if f not in back} | {f: old[f] for f in back if f in old}
    return ("u" if back else None, image if back else None, [f for f in changed if f not in back and get(now, f) != get(old, f)])


def test_undo(spark, base, customers):
    start, end = 1793955600000, 1793966400000
    old, bad, now = ({i: _image(c) for (_, i), c in brute.current_state(customers, at_ms=ms).items()} for ms in (start, end, None))
    want = {i: _undone(old.get(i), bad.get(i), now.get(i)) for i in old.keys() | bad.keys()}
    rows = state_jobs.undo_faulty_changes(spark, base).collect()
    got = {r.id: (r.op, json.loads(r.after_json) if r.after_json else None, r.kept_fields) for r in rows}
    assert len(got) == len(rows)
    assert not [i for i in want.keys() | got.keys() if got.get(i) != want.get(i) and not _open(i)]


def test_undo_field_by_field(spark):
    rows = [
        (1, 1, "c", 1, '{"a":1,"b":"x","c":[1],"e":2}'), (1, 2, "u", 5, '{"a":2,"b":"y","c":[2],"d":1,"e":2.0}'), (1, 3, "u", 9, '{"a":2,"b":"z","c":[1],"d":1,"e":3}'),
        (2, 4, "c", 1, '{"a":1}'), (2, 5, "d", 5, None),
        (3, 6, "c", 5, '{"a":1}'),
        (4, 7, "c", 5, '{"a":1}'), (4, 8, "u", 9, '{"a":2}'),
        (5, 9, "c", 1, '{"a":1}'), (5, 10, "u", 5, '{"a":1.0,"b":null}'),
        (6, 11, "c", 1, '{"a":1}'), (6, 12, "d", 5, None), (6, 13, "c", 9, '{"a":3}'),
        (7, 14, "c", 1, '{"a":1}'), (7, 15, "u", 5, '{"a":2}'), (7, 16, "d", 9, None),
        (8, 17, "c", 1, '{"a":null,"b":1}'), (8, 18, "u", 5, None),
    ]
    found = undo_period(spark.createDataFrame(rows, CHANGE), 4, 8)
    got = {r.id: (r.op, r.after_json, r.kept_fields) for r in found.collect()}
    assert got == {
        1: ("u", '{"b":"z","c":[1],"e":3,"a":1}', ["b"]), 2: ("c", '{"a":1}', []), 3: ("d", None, []), 4: (None, None, []),
        6: (None, None, []), 7: (None, None, []), 8: ("u", '{"b":1}', []),
    }
    assert undo_period(spark.createDataFrame([], CHANGE), 4, 8).isEmpty()


def test_refill(spark, base, customers):
    rows = state_jobs.topic_refill(spark, base).collect()
    per_partition = defaultdict(list)
    for change in sorted((c for c in customers.values() if c["lsn"] is not None), key=lambda c: c["lsn"]):
        per_partition[change["id"] % 3] += [(change["lsn"], gone, change) for gone in ([False, True] if change["op"] == "d" else [False])]
    got = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.partition, r.offset)):
        got[row.partition].append(row)
    for part, messages in got.items():
        assert [m.offset for m in messages] == list(range(len(messages)))
        assert [(m.lsn, m.tombstone) for m in messages if not _open(json.loads(m.key)["id"])] == [
            (lsn, gone) for lsn, gone, c in per_partition[part] if not _open(c["id"])
        ]
        for message, (_, gone, change) in zip(messages, per_partition[part]):
            if _open(change["id"]) or _open(json.loads(message.key)["id"]):
                continue
            assert json.loads(message.key) == {"id": change["id"]} and (message.value is None) == gone
            if not gone:
                value = json.loads(message.value)
                assert list(value) == ["before", "after", "source", "op", "ts_ms", "ts_us", "ts_ns"]
                assert (value["op"], value["after"] or {}, value["source"]["lsn"]) == (change["op"], _image(change), change["lsn"])


def test_refill_is_a_feed(spark, small):
    """The other jobs read what was written: bronze ingestion gives back the same changes."""
    from changeflow.operators.refill import refill

    known = state_jobs.customer_changes(spark, small).checkpoint()
    columns = ["id", "before_json", "after_json", "source_json", "op", "ts_ms", "ts_us", "ts_ns"]
    again = to_bronze(refill(known, "t", partitions=2, parts=5), "bare").select(*columns)
    # Parsing may write characters as escapes, so images are compared as JSON values.
    known, again = (
        rows.select("id", "op", "ts_ms", "ts_us", "ts_ns", *(canonical_json(F.col(c)) for c in columns if c.endswith("json")))
        for rows in (known.where("lsn is not null"), again)
    )
    assert known.count() == again.count() and not known.exceptAll(again).collect()


# Rows made up for the test.
IMAGES = [
    ("shop.a", '{"id":1,"n":1,"x":1,"ok":true,"tags":["a",null],"mix":"é","none":null,"big":12345678901234567890}'),
    ("shop.a", '{"id":2,"n":2,"x":1.5,"ok":null,"tags":[],"mix":{"b":1, "a":[2]},"odd, name":"c"}'),
    ("shop.b", '{"id":1,"tags":["a",1],"e":1e2}'), ("shop.b", None), ("shop.c", '{"Name":"A","name":"b"}'), ("shop.c", None), ("shop.d", None),
]


def test_typed_tables_of_the_feed(spark, base, feed):
    filled, rows = defaultdict(int), defaultdict(int)
    for (topic, _), change in brute.current_state(feed).items():
        rows[topic] += 1
        for field, value in _image(change).items():
            filled[topic, field] += value is not None
    got = {(r.topic, r.field): (r.rows, r.filled) for r in state_jobs.publish_typed_tables(spark, base).collect()}
    assert got.keys() == filled.keys()
    if not brute.CONFLICTED:
        assert got == {k: (rows[k[0]], n) for k, n in filled.items()}
