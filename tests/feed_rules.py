"""Brute-force statement of the feed rules in plain Python.

Used only by the tests: every record is decoded with ``json.loads`` and
judged field by field, independently of the Spark expressions under test.
"""

from __future__ import annotations

import json

INT64 = (-(2**63), 2**63 - 1)


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]


def _dump(v):
    return None if v is None else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def judge(value: bytes | None, mode: str = "auto"):
    """(outcome, envelope dict or None) for one record value."""
    if value is None:
        return "tombstone", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        root = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "bad_message", None
    if not isinstance(root, dict):
        return "bad_message", None
    if mode in ("wrapped", "auto") and "payload" in root:
        env = root["payload"]
        if not isinstance(env, dict):
            return "bad_message", None
    elif mode == "wrapped":
        env = {}
    else:
        env = root
    before, after = env.get("before"), env.get("after")
    if after is not None and not isinstance(after, dict):
        return "bad_image", None
    key = after.get("id") if isinstance(after, dict) else None
    if key is None:
        if before is not None and not isinstance(before, dict):
            return "bad_image", None
        key = before.get("id") if isinstance(before, dict) else None
    if key is not None and not _is_int(key):
        return "bad_key", None
    for name in ("ts_ms", "ts_us", "ts_ns"):
        t = env.get(name)
        if t is not None and not _is_int(t):
            return "bad_message", None
    row = {
        "id": key,
        "before_json": _dump(before),
        "after_json": _dump(after),
        "source_json": _dump(env.get("source")),
        "op": env.get("op"),
        "ts_ms": env.get("ts_ms"),
        "ts_us": env.get("ts_us"),
        "ts_ns": env.get("ts_ns"),
    }
    return "kept", row


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def as_json_value(text):
    """Parse a JSON text for comparison as a value (NULL stays None)."""
    return None if text is None else json.loads(text)
