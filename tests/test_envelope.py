"""The record classifier against literal cases and a brute-force parser."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from changeflow.functions.envelope import classify
from tests.feed_rules import as_json_value, judge

# Literal records with their outcome and id in wrapped mode.
WRAPPED_CASES = [
    (b'{"payload":{"after":{"id":1},"op":"r","ts_ns":1704067207179575123}}', "kept", 1),
    (b'{"schema":{},"payload":{"after":{"z": null, "id": 2, "n": "Zo\xc3\xab"},"op":"c"}}', "kept", 2),
    (b'{"payload":{"before":{"id":3},"after":{"id":4},"op":"u"}}', "kept", 4),
    (b'{"payload":{"before":{"id":5},"after":null,"op":"d"}}', "kept", 5),
    (b'{"payload":{"before":{"id":6},"after":{"id":null},"op":"u"}}', "kept", 6),
    (b'{"payload":{"before":{"id":7},"after":{"id":0},"op":"u"}}', "kept", 0),
    (b'{"payload":{"op":"t"}}', "kept", None),
    (b"{}", "kept", None),
    (b'{"after":{"id":9},"op":"c"}', "kept", None),
    (b'{"payload":{"before":[1],"after":{"id":10}}}', "kept", 10),
    (None, "tombstone", None),
    (b"a\xffb", "bad_utf8", None),
    (b"", "bad_message", None),
    (b'{"payload":{"op":"c"', "bad_message", None),
    (b'[{"payload":{"op":"c"}}]', "bad_message", None),
    (b"null", "bad_message", None),
    (b'{"payload":null}', "bad_message", None),
    (b"{'payload':{'op':'c'}}", "bad_message", None),
    (b'{"payload":{"after":"x"}}', "bad_image", None),
    (b'{"payload":{"before":[1],"op":"d"}}', "bad_image", None),
    (b'{"payload":{"after":{"id":1.5}}}', "bad_key", None),
    (b'{"payload":{"after":{"id":1},"ts_ms":"soon"}}', "bad_message", None),
    # Further edges: trailing text, a quoted id, a quoted time, string payload.
    (b'{"payload":{"after":{"id":1}}}garbage', "bad_message", None),
    (b'{"payload":{"after":{"id":1}}} ', "kept", 1),
    (b'{"payload":{"after":{"id":"17"}}}', "bad_key", None),
    (b'{"payload":{"after":{"id":17,"x":{"id":"a"}}}}', "kept", 17),
    (b'{"payload":{"after":{"id":1},"ts_ms":"12"}}', "bad_message", None),
    (b'{"payload":"{\\"op\\":\\"c\\"}"}', "bad_message", None),
    (b'{"payload":{"after":{"id":12345678901234567890}}}', "bad_key", None),
    (b'{"payload":{"after":"x","ts_ms":"soon"}}', "bad_image", None),
    (b'"text"', "bad_message", None),
    # Images that are strings holding JSON are not objects.
    (b'{"payload":{"after":"{\\"id\\":1}"}}', "bad_image", None),
    (b'{"payload":{"before":"{\\"id\\":3}","op":"d"}}', "bad_image", None),
    (b'{"payload":{"before":"{\\"id\\":3}","after":{"id":4}}}', "kept", 4),
    (b'{"payload":{"after":"{}"}}', "bad_image", None),
    (b'{"payload":{"after":{"id":5,"note":"x\\"after\\":\\"{"}}}', "kept", 5),
    (b"5", "bad_message", None),
    # Text that closes an array around the message, and a space before a string image.
    (b'{"payload":{"after":{"id":1}}}] junk', "bad_message", None),
    (b'{"payload":{"after":{"id":1}}}]', "bad_message", None),
    (b'{"payload":{"after": "{\\"id\\":1}"}}', "bad_image", None),
    (b'{"payload":{"after":{"id":1}}},0] junk', "bad_message", None),
    (b'{"payload":{"after":{"id":1}}},0', "bad_message", None),
]


def _run(spark, values, mode):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, value binary")
    rows = classify(df, mode).orderBy("n").collect()
    return rows


def test_wrapped_literal_cases(spark):
    rows = _run(spark, [c[0] for c in WRAPPED_CASES], "wrapped")
    for (value, outcome, key), row in zip(WRAPPED_CASES, rows):
        assert (row.outcome, row.id if outcome == "kept" else None) == (outcome, key), value


def test_literal_cases_agree_with_rules_in_every_mode(spark):
    values = [c[0] for c in WRAPPED_CASES]
    for mode in ("wrapped", "bare", "auto"):
        rows = _run(spark, values, mode)
        for value, row in zip(values, rows):
            outcome, env = judge(value, mode)
            assert row.outcome == outcome, (mode, value)
            if env is not None:
                assert row.id == env["id"], (mode, value)
                for col in ("before_json", "after_json", "source_json"):
                    assert as_json_value(row[col]) == as_json_value(env[col]), (mode, value, col)


def test_compact_json_keeps_key_order_and_nulls(spark):
    rows = _run(spark, [b'{"payload":{"after":{"z": null, "id": 2, "n": "Zo\xc3\xab"}}}'], "wrapped")
    assert rows[0].after_json == '{"z":null,"id":2,"n":"Zoë"}'
    assert rows[0].before_json is None


def test_nanoseconds_are_exact(spark):
    rows = _run(spark, [WRAPPED_CASES[0][0]], "wrapped")
    assert rows[0].ts_ns == 1704067207179575123
    assert rows[0].ts_ms is None


@pytest.mark.parametrize("mode", ["wrapped", "bare", "auto"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_feed_matches_brute_force(spark, data_root, folder, mode):
    path = os.path.join(data_root, folder, "feed_messages.parquet")
    feed = spark.read.parquet(path)
    got = (
        classify(feed, mode)
        .select("topic", "partition", "offset", "value", "outcome", "id", "before_json",
                "after_json", "source_json", "op", "ts_ms", "ts_us", "ts_ns")
        .collect()
    )
    assert len(got) == feed.count()
    for row in got:
        outcome, env = judge(row.value, mode)
        assert row.outcome == outcome, (row.topic, row.partition, row.offset, row.value[:200] if row.value else None)
        if env is None:
            continue
        assert row.id == env["id"]
        assert row.op == env["op"]
        assert (row.ts_ms, row.ts_us, row.ts_ns) == (env["ts_ms"], env["ts_us"], env["ts_ns"])
        for col in ("before_json", "after_json", "source_json"):
            assert as_json_value(row[col]) == as_json_value(env[col])


def test_filter_does_not_repeat_the_parse(spark, small):
    feed = spark.read.parquet(os.path.join(small, "feed_messages.parquet"))
    kept = classify(feed, "auto").filter(F.col("outcome") == "kept")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    filter_line = plan.splitlines()[0]
    assert filter_line.startswith("Filter") and "from_json" not in filter_line
    # The main parse, plus conditional re-parses for rare records: lenient-only
    # syntax, a failure beside a payload, a quoted id, and a string-valued
    # after or before image at either level (four).
    assert plan.count("from_json") == 8


def test_strict_and_lenient_decoding(spark):
    from changeflow.functions.text import lenient_text, strict_text

    # Made-up byte strings: valid text, an invalid byte, and NULL.
    df = spark.createDataFrame([(b"ok",), (b"a\xffb",), (None,)], "value binary")
    rows = df.select(strict_text(F.col("value")).alias("s"), lenient_text(F.col("value")).alias("l")).collect()
    assert [(r.s, r.l) for r in rows] == [("ok", "ok"), (None, "a\ufffdb"), (None, None)]
