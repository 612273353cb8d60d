"""Joins as of a moment, orphans, net changes and daily figures against plain-Python replays."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from changeflow.operators.deltas import net_change
from changeflow.plans import state_jobs
from tests import brute

PAYMENTS, ADDRESSES = "shopdb.billing.payments", "shopdb.public.addresses"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def customers(base):
    return brute.customer_changes(brute.load(base, "bronze_customers"), brute.load(base, "feed_messages"))


@pytest.fixture(scope="module")
def feed(base):
    return brute.feed_changes(brute.load(base, "feed_messages"))


def _image(change):
    image = json.loads(change["after_json"]) if change and change["after_json"] else {}
    return image if isinstance(image, dict) else {}


def _text(value):
    return value if isinstance(value, str) else None


def _clear(rows, key=lambda r: r["id"]):
    return [r for r in rows if (None, key(r)) not in brute.CONFLICTED]


def test_payments_with_customer(spark, base, customers, feed):
    per_id = defaultdict(list)
    for change in customers.values():
        if change["lsn"] is not None:
            per_id[change["id"]].append(change)
    want = {}
    for (topic, lsn), change in feed.items():
        if topic != PAYMENTS or lsn is None or change["op"] == "d" or change["after_json"] is None:
            continue
        image = _image(change)
        customer = brute._int(image.get("customer_id"))
        then = max((c for c in per_id[customer] if c["lsn"] < lsn), key=lambda c: c["lsn"], default=None)
        then = then if then and then["op"] != "d" else None
        want[lsn] = (
            change["id"], change["op"], change["commit_ms"], customer, brute._int(image.get("amount_cents")),
            _text(image.get("currency")), _text(image.get("state")), then and then["lsn"],
            _text(_image(then).get("country")), _text(_image(then).get("status")),
        )
    rows = state_jobs.payments_with_customer(spark, base).collect()
    got = {r.lsn: tuple(r)[1:] for r in rows}
    assert len(rows) == len(got) and set(got) == set(want)
    open_ids = {i for _, i in brute.CONFLICTED}
    differ = [lsn for lsn in got if got[lsn] != want[lsn] and not {got[lsn][0], got[lsn][3]} & open_ids]
    assert not differ and any(row[7] for row in got.values())


def test_orphans(spark, base, customers, feed):
    last = {}
    for change in customers.values():
        if change["id"] not in last or (change["lsn"] or -1) > (last[change["id"]]["lsn"] or -1):
            last[change["id"]] = change
    want = set()
    for (topic, i), change in brute.current_state(feed).items():
        if topic not in (PAYMENTS, ADDRESSES):
            continue
        customer = brute._int(_image(change).get("customer_id"))
        if customer is None:
            want.add((topic, i, None, change["lsn"], "no_reference"))
        elif customer not in last:
            want.add((topic, i, customer, change["lsn"], "unknown"))
        elif last[customer]["op"] == "d":
            want.add((topic, i, customer, change["lsn"], "deleted"))
    got = {tuple(r) for r in state_jobs.orphaned_child_rows(spark, base).collect()}
    open_ids = {i for _, i in brute.CONFLICTED}
    assert {r for r in got ^ want if not {r[1], r[2]} & open_ids} == set()
    assert got


def test_delta_turns_one_state_into_the_next(spark, base, customers):
    first, then = 1793836800000, 1793923200000
    old, new = (brute.current_state(customers, at_ms=ms) for ms in (first, then))
    want = {}
    for key in set(old) | set(new):
        before, after = old.get(key), new.get(key)
        if before and after:
            if _image(before) != _image(after):
                want[key[1]] = ("u", after["lsn"], _image(after))
        elif after:
            want[key[1]] = ("c", after["lsn"], _image(after))
        else:
            want[key[1]] = ("d", None, {})
    rows = _clear(state_jobs.warehouse_delta(spark, base).collect())
    assert {r["id"]: (r["op"], r["lsn"], _image(r)) for r in rows} == {
        i: row for i, row in want.items() if (None, i) not in brute.CONFLICTED
    }
    assert state_jobs.warehouse_delta(spark, base, then, then).isEmpty()


def test_delta_compares_images_by_value(spark):
    rows = [  # id, lsn, op, commit_ms, after_json
        (1, 1, "c", 1, '{"a":1,"b":[1,2]}'), (1, 2, "u", 9, '{"b":[1,2],"a":1.0}'),
        (2, 3, "c", 1, '{"b":[1,2]}'), (2, 4, "u", 9, '{"b":[2,1]}'),
        (3, 5, "c", 8, '{"a":1}'), (3, 6, "d", 9, None),
        (4, 7, "c", 1, '{"a":1}'), (4, 8, "d", 8, None), (4, 9, "c", 9, '{"a":1}'),
        (5, 10, "c", None, '{"a":1}'),
    ]
    changes = spark.createDataFrame(rows, "id long, lsn long, op string, commit_ms long, after_json string")
    assert [tuple(r) for r in net_change(changes, 5, 10).collect()] == [(2, "u", '{"b":[2,1]}', 4)]
    assert net_change(changes.limit(0), 5, 10).isEmpty()


def test_daily_base(spark, base, customers):
    got = {(r.day, r.status): (r.customers, r.balance_cents) for r in state_jobs.customer_base_daily(spark, base).collect()}
    day, want = dt.date(2026, 9, 7), {}
    while day <= dt.date(2026, 11, 8):
        end = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000) + 86_399_999
        groups = defaultdict(list)
        for change in brute.current_state(customers, at_ms=end).values():
            image = _image(change)
            groups[_text(image.get("status"))].append(brute._int(image.get("balance_cents")))
        for status, balances in groups.items():
            known = [b for b in balances if b is not None]
            want[day, status] = (len(balances), sum(known) if known else None)
        day += dt.timedelta(1)
    if brute.CONFLICTED:  # which of two changes with one lsn counts is open, and so are their sums
        assert {k: v[0] for k, v in got.items()}.keys() == want.keys()
        assert all(abs(got[k][0] - want[k][0]) <= len(brute.CONFLICTED) for k in want)
    else:
        assert got == want
