"""Skew-safe per-key scans against a brute-force scan, with a hot key that
spans many range partitions, NULL keys and empty partitions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from changeflow.operators.ordered import with_following, with_prior_max


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    order = 0
    for _ in range(3000):
        order += 1
        r = rnd.random()
        # Made-up keys: one key holds about 60% of the rows, a few are NULL.
        if r < 0.6:
            key = 17
        elif r < 0.62:
            key = None
        else:
            key = rnd.randint(1, 40)
        rows.append((key, rnd.choice(["a", "b"]), order, rnd.randint(0, 10_000)))
    return rows


def _groups(rows):
    g = defaultdict(list)
    for key, kind, order, value in rows:
        g[(key, kind)].append((order, value))
    for v in g.values():
        v.sort()
    return g


@pytest.mark.parametrize("parts", [1, 3, 16, 64])
def test_following_matches_brute_force(spark, parts):
    rows = _rows(parts)
    df = spark.createDataFrame(rows, "key long, kind string, ord long, value long")
    got = with_following(df, ["key", "kind"], ["ord"], ["ord", "value"], parts=parts).collect()
    want = {}
    for (key, kind), items in _groups(rows).items():
        for i, (order, _) in enumerate(items):
            nxt = items[i + 1] if i + 1 < len(items) else (None, None)
            want[(key, kind, order)] = nxt
    assert len(got) == len(rows)
    for r in got:
        assert (r.next_ord, r.next_value) == want[(r.key, r.kind, r.ord)]


@pytest.mark.parametrize("parts", [1, 3, 16, 64])
def test_prior_max_matches_brute_force(spark, parts):
    rows = _rows(100 + parts)
    df = spark.createDataFrame(rows, "key long, kind string, ord long, value long")
    got = with_prior_max(df, ["key", "kind"], ["ord"], "value", "prior", parts=parts).collect()
    want = {}
    for (key, kind), items in _groups(rows).items():
        best = None
        for order, value in items:
            want[(key, kind, order)] = best
            best = value if best is None else max(best, value)
    assert len(got) == len(rows)
    for r in got:
        assert r.prior == want[(r.key, r.kind, r.ord)]


def test_more_partitions_than_rows(spark):
    rows = [(1, "a", 1, 5), (1, "a", 2, 3), (2, "a", 1, 9)]
    df = spark.createDataFrame(rows, "key long, kind string, ord long, value long")
    got = {(r.key, r.ord): r.prior for r in with_prior_max(
        df, ["key", "kind"], ["ord"], "value", "prior", parts=50).collect()}
    assert got == {(1, 1): None, (1, 2): 5, (2, 1): None}
    nxt = {(r.key, r.ord): r.next_ord for r in with_following(
        df, ["key", "kind"], ["ord"], ["ord"], parts=50).collect()}
    assert nxt == {(1, 1): 2, (1, 2): None, (2, 1): None}
