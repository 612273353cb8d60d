"""Capture of tables with any key, from small exports."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from changeflow.operators.table_capture import capture_listed, capture_table

NAN = float("nan")
COLUMNS = "area string, no int, price double, at timestamp"
AT = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def _events(df):
    load = lambda text: text and json.loads(text)
    return {(r.to_version, r.key_json): (r.op, load(r.before_json), load(r.after_json)) for r in df.collect()}


def test_compound_key_and_every_kind_of_change(spark):
    old = spark.createDataFrame([("a", 1, 1.5, AT), ("a", 2, NAN, None), ("b", 1, 0.0, None), ("b", 2, 2.0, None), ("b", 2, 2.0, None)], COLUMNS)
    new = spark.createDataFrame([("a", 1, None, AT), ("a", 2, NAN, None), ("b", 1, -0.0, None), ("c", 1, float("-inf"), None)], COLUMNS)
    row = lambda area, no, price, at=None: {"area": area, "no": no, "price": price, "at": at}
    micros = int(AT.timestamp()) * 1_000_000
    a1, b2 = row("a", 1, 1.5, micros), row("b", 2, 2.0)
    df = capture_table(old, new, "shop.public.prices", ["area", "no"])
    assert df.count() == 4 + 3
    assert _events(df) == {
        (1, '{"area":"a","no":1}'): ("r", None, a1),
        (1, '{"area":"a","no":2}'): ("r", None, row("a", 2, "NaN")),
        (1, '{"area":"b","no":1}'): ("r", None, row("b", 1, 0.0)),
        (1, '{"area":"b","no":2}'): ("r", None, b2),
        (2, '{"area":"a","no":1}'): ("u", a1, row("a", 1, None, micros)),
        (2, '{"area":"b","no":2}'): ("d", b2, None),
        (2, '{"area":"c","no":1}'): ("c", None, row("c", 1, "-Infinity")),
    }
    empty = old.limit(0)
    assert capture_table(empty, empty, "t").isEmpty()


@pytest.mark.parametrize("rows, fault", [([(None, 1, 1.0, None)], "null"), ([("a", 1, 1.0, None), ("a", 2, 1.0, None)], "conflicting")])
def test_unfit_keys_are_refused(spark, rows, fault):
    unfit, fit = spark.createDataFrame(rows, COLUMNS), spark.createDataFrame([("a", 1, 1.0, None)], COLUMNS)
    for pair in ((unfit, fit), (fit, unfit)):
        with pytest.raises(ValueError, match=fault):
            capture_table(*pair, "t")


def test_only_listed_tables(spark):
    one = spark.createDataFrame([("a", 1, 1.0, None)], COLUMNS)
    exports = {"prices": (one, one), "areas": (one, one), "spare": (one, one)}
    found = capture_listed(exports, "PUBLIC.prices, public.a.*", "eu", {"areas": ["area", "no"]})
    assert {(r.topic, r.key_json) for r in found.collect()} == {("eu.public.prices", '{"area":"a"}'), ("eu.public.areas", '{"area":"a","no":1}')}
    with pytest.raises(ValueError, match="no table"):
        capture_listed(exports, "public.b")
