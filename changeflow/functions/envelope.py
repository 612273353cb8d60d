"""Classify change-feed records and flatten their envelopes.

A record's value is UTF-8 JSON holding a change envelope with ``before``,
``after``, ``source``, ``op``, ``ts_ms``, ``ts_us`` and ``ts_ns``. The
envelope sits under ``payload`` ("wrapped", what a JSON converter with
schemas enabled writes) or at the root ("bare"). Each record gets exactly
one outcome:

``tombstone``
    NULL value.
``bad_utf8``
    Bytes that are not valid UTF-8.
``bad_message``
    Not exactly one JSON object (empty, truncated, trailing text, array,
    scalar, string, single quotes), or a ``payload`` key whose value is not
    an object (wrapped and auto modes).
``bad_image``
    ``after`` neither NULL nor an object, or ``before`` neither NULL nor an
    object when ``after`` gives no id.
``bad_key``
    The consulted id is present but not an integer.
``bad_message``
    A time (``ts_ms``, ``ts_us``, ``ts_ns``) that is not an integer.
``kept``
    Everything else, including a wrapped-mode root without ``payload``,
    which flattens to eight NULLs.

The whole decision is one ``from_json`` per record plus two token scans
(trailing text, and the key of an image); records whose parse failed get a
strict re-check of their syntax, and the rare ones with a quoted id or a
failure beside a payload a small typed re-parse. No Python runs per row,
and it works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import (
    STRICT_OPTIONS,
    UNPARSED,
    has_key,
    integer_token,
    one_object,
    quoted_member,
)

MODES = ("wrapped", "bare", "auto")

OUTCOMES = ("tombstone", "kept", "bad_utf8", "bad_message", "bad_image", "bad_key")

_ENVELOPE = (
    "before string, after string, source string, op string, "
    "ts_ms bigint, ts_us bigint, ts_ns bigint"
)


def envelope_schema(mode: str) -> str:
    """DDL of the ``from_json`` schema used for ``mode``.

    The row images and the source block are read as strings, which makes
    Spark re-emit them as compact JSON with key order and text kept.
    """
    if mode not in MODES:
        raise ValueError(f"envelope mode must be one of {MODES}, not {mode!r}")
    parts = []
    if mode in ("wrapped", "auto"):
        parts.append(f"payload struct<{_ENVELOPE}>")
    if mode in ("bare", "auto"):
        parts.append(_ENVELOPE)
    parts.append(f"{UNPARSED} string")
    return ", ".join(parts)


def _parse(df: DataFrame, value: str, mode: str) -> DataFrame:
    """Stage 1: decode and parse once. A generator stops Catalyst from
    copying the parse into later filters and projections."""
    text = F.col(value).cast("string")
    valid = F.is_valid_utf8(text)
    parsed = F.when(valid, F.from_json(text, envelope_schema(mode), STRICT_OPTIONS))
    return df.select(
        *df.columns,
        F.inline(
            F.array(
                F.struct(
                    text.alias("_cf_text"),
                    valid.alias("_cf_valid"),
                    parsed.alias("_cf_parsed"),
                )
            )
        ),
    )


def _stage(df: DataFrame, keep: list[str], **named: Column) -> DataFrame:
    """Materialise ``named`` columns once per row behind a generator, so later
    expressions read them instead of re-evaluating them."""
    return df.select(
        *keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in named.items()])))
    )


def classify(df: DataFrame, mode: str = "auto", value: str = "value", key: str = "id") -> DataFrame:
    """Add ``outcome`` and the eight bronze columns to every record.

    ``key`` is the integer field of the row images that becomes the column ``id``.

    Columns of ``df`` are carried through unchanged, so callers can keep
    topic, partition, offset or timestamps next to the parsed change.
    """
    cols = list(df.columns)
    parsed = _parse(df, value, mode)
    text, p = F.col("_cf_text"), F.col("_cf_parsed")
    unparsed = p[UNPARSED].isNotNull()
    names = ["before", "after", "source", "op", "ts_ms", "ts_us", "ts_ns"]

    # Stage 2: is it one JSON object, where is the envelope, is it usable.
    if mode in ("wrapped", "auto"):
        has_pay = p["payload"].isNotNull() | has_key(text, "payload")
    else:
        has_pay = F.lit(False)
    staged = _stage(
        parsed,
        [*cols, "_cf_valid", "_cf_parsed", "_cf_text"],
        _cf_whole=one_object(text, unparsed),
        _cf_has_pay=has_pay,
    )
    has_pay = F.col("_cf_has_pay")
    pay = p["payload"]
    if mode == "wrapped":
        env = {n: pay[n] for n in names}
        time_bad = unparsed & pay.isNotNull()
        pay_bad = has_pay & pay.isNull()
    elif mode == "bare":
        env = {n: p[n] for n in names}
        time_bad = unparsed
        pay_bad = F.lit(False)
    else:
        env = {n: F.when(has_pay, pay[n]).otherwise(p[n]) for n in names}
        # A failure may sit in the level that is not used; re-parse the rare
        # failing records that have a payload with the payload alone.
        payload_unparsed = F.from_json(text, envelope_schema("wrapped"), STRICT_OPTIONS)[
            UNPARSED
        ].isNotNull()
        time_bad = unparsed & (~has_pay | payload_unparsed)
        pay_bad = has_pay & pay.isNull()

    def image_is_string(name: str) -> Column:
        # A string image re-emits without its quotes, so one holding "{...}"
        # would pass for an object. Only records whose text holds a
        # string value under that name get a typed re-parse of that image.
        quoted = quoted_member(text, name, compact=False)
        image = f"`{name}` map<string,string>"
        wrapped = F.from_json(text, f"payload struct<{image}>, {UNPARSED} string", STRICT_OPTIONS)
        bare = F.from_json(text, f"{image}, {UNPARSED} string", STRICT_OPTIONS)
        if mode == "wrapped":
            failed = wrapped[UNPARSED].isNotNull()
        elif mode == "bare":
            failed = bare[UNPARSED].isNotNull()
        else:
            failed = F.when(has_pay, wrapped[UNPARSED].isNotNull()).otherwise(
                bare[UNPARSED].isNotNull()
            )
        return F.when(~quoted, F.lit(False)).otherwise(F.coalesce(failed, F.lit(False)))

    # Stage 3: the envelope fields, and the structural verdict so far.
    structural = (
        F.when(F.col(value).isNull(), "tombstone")
        .when(~F.col("_cf_valid"), "bad_utf8")
        .when(~F.col("_cf_whole"), "bad_message")
        .when(pay_bad, "bad_message")
    )
    enveloped = _stage(
        staged,
        cols,
        _cf_early=structural,
        _cf_time_bad=time_bad,
        _cf_after_str=image_is_string("after"),
        _cf_before_str=image_is_string("before"),
        **{f"_cf_{n}": env[n] for n in names},
    )

    # Stage 4: which image gives the key, and its raw token.
    after, before = F.col("_cf_after"), F.col("_cf_before")
    after_obj = after.startswith("{") & ~F.col("_cf_after_str")
    after_token = F.when(after_obj, F.get_json_object(after, f"$['{key}']"))
    keyed = _stage(
        enveloped,
        [*cols, "_cf_early", "_cf_time_bad", "_cf_before_str", *[f"_cf_{n}" for n in names]],
        _cf_after_token=after_token,
        _cf_after_bad=after.isNotNull() & ~after_obj,
    )
    after_token = F.col("_cf_after_token")
    consult_before = after_token.isNull()
    before_obj = before.startswith("{") & ~F.col("_cf_before_str")
    before_token = F.when(consult_before & before_obj, F.get_json_object(before, f"$['{key}']"))
    image_bad = F.col("_cf_after_bad") | (consult_before & before.isNotNull() & ~before_obj)
    tokens = _stage(
        keyed,
        [*cols, "_cf_early", "_cf_time_bad", "_cf_before_str", *[f"_cf_{n}" for n in names]],
        _cf_token=F.coalesce(after_token, before_token),
        _cf_holder=F.when(after_token.isNotNull(), after).otherwise(before),
        _cf_image_bad=image_bad,
    )

    # Stage 5: the outcome and the bronze columns.
    token = F.col("_cf_token")
    key_bad = token.isNotNull() & ~integer_token(token, F.col("_cf_holder"), key)
    outcome = (
        F.when(F.col("_cf_early").isNotNull(), F.col("_cf_early"))
        .when(F.col("_cf_image_bad"), "bad_image")
        .when(key_bad, "bad_key")
        .when(F.col("_cf_time_bad"), "bad_message")
        .otherwise("kept")
    )
    # A string image kept beside an after image keeps its quotes.
    quoted_before = F.regexp_extract(F.to_json(F.array(before)), r"^\[(.*)\]$", 1)
    return _stage(
        tokens,
        cols,
        outcome=outcome,
        id=token.try_cast("bigint"),
        before_json=F.when(F.col("_cf_before_str"), quoted_before).otherwise(before),
        after_json=after,
        source_json=F.col("_cf_source"),
        op=F.col("_cf_op"),
        ts_ms=F.col("_cf_ts_ms"),
        ts_us=F.col("_cf_ts_us"),
        ts_ns=F.col("_cf_ts_ns"),
    )
