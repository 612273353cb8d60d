"""JSON checks shared by the feed parsers, as column expressions.

Spark's ``from_json`` is lenient in ways a change feed must not be: it
accepts single quotes unless told otherwise and it ignores text after the
first complete value. These helpers make the strict checks explicit.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Name of the column ``from_json`` fills with the raw text when a record or
#: one of its typed fields does not parse.
UNPARSED = "__unparsed_record"

#: Options for strict parsing; partial results still fill the other fields.
STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": UNPARSED,
}

_INTEGER = r"^-?(0|[1-9][0-9]*)$"


def starts_object(text: Column) -> Column:
    """The text begins with ``{`` after optional JSON white space."""
    return text.startswith("{") | (
        F.substring(text, 1, 1).isin(" ", "\t", "\n", "\r") & text.rlike(r"^[ \t\n\r]*\{")
    )


def single_value(text: Column) -> Column:
    """The text holds exactly one well-formed JSON value and nothing after it.

    In brackets one value makes an array of one, and with a 0 behind it an array of
    two. Trailing text or a second value makes either array invalid or longer. A
    text that closes the array itself hides what follows, but then it can't give
    both lengths. ``json_array_length`` is a token scan that builds nothing.
    """
    one, two = (F.json_array_length(F.concat(F.lit("["), text, F.lit(end))) for end in ("]", ",0]"))
    return F.coalesce((two == 2) & (one == 1), F.lit(False))


def strict_syntax(text: Column, parse_failed: Column | None = None) -> Column:
    """The text parses under strict JSON rules as an object.

    Spark's JSON functions accept single quotes and raw control characters
    (for Hive compatibility); this checks with a strict ``from_json``.
    ``parse_failed`` is the failure flag of a strict parse already made of
    the same text: only a failed parse can hide such syntax, so the check
    then runs for those records alone.
    """
    # Only called for texts that start with "{", for which the parse always
    # returns a row; a syntax error fills the unparsed-record column.
    strict = F.from_json(text, f"{UNPARSED} string", STRICT_OPTIONS)
    ok = F.coalesce(strict[UNPARSED].isNull(), F.lit(False))
    if parse_failed is None:
        return ok
    return F.when(~parse_failed, F.lit(True)).otherwise(ok)


def one_object(text: Column, parse_failed: Column | None = None) -> Column:
    """Exactly one JSON object: no array, scalar, truncation or trailing text,
    and nothing only a lenient parser accepts."""
    return starts_object(text) & single_value(text) & strict_syntax(text, parse_failed)


def has_key(text: Column, key: str) -> Column:
    """The outermost object of ``text`` has ``key``, whatever its value."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), F.lit(key)), F.lit(False))


def quoted_member(text: Column, field: str, compact: bool) -> Column:
    """``text`` holds a member ``field`` whose value is a JSON string."""
    if compact:
        return text.contains(f'"{field}":"')
    return text.rlike(f'"{re.escape(field)}"[ \\t\\r\\n]*:[ \\t\\r\\n]*"')


def _typed_schema(path: list[str]) -> str:
    ddl = "bigint"
    for name in reversed(path[1:]):
        ddl = f"struct<`{name}`: {ddl}>"
    return f"`{path[0]}` {ddl}, {UNPARSED} string"


def integer_token(token: Column, container: Column, field: str, compact: bool = True) -> Column:
    """Whether the JSON member ``field`` of ``container`` is an integer.

    ``token`` is ``get_json_object(container, '$.field')``, which removes the
    quotes of a string value. Integers are recognised from the token text;
    when the container holds a string-valued member of that name anywhere,
    the answer comes from a typed parse of the container instead, so the
    string ``"17"`` is not taken for the number 17. ``compact`` says the
    container is Spark's own compact re-rendering (no white space).
    """
    return _integer_check(token, container, [field], compact)


def _integer_check(token: Column, container: Column, path: list[str], compact: bool) -> Column:
    looks_integer = F.coalesce(
        token.rlike(_INTEGER) & token.try_cast("bigint").isNotNull(), F.lit(False)
    )
    typed_ok = F.from_json(container, _typed_schema(path), STRICT_OPTIONS)[UNPARSED].isNull()
    return F.when(~looks_integer, F.lit(False)).when(
        ~quoted_member(container, path[-1], compact), F.lit(True)
    ).otherwise(typed_ok)


def integer_path(text: Column, path: list[str], compact: bool = False) -> Column:
    """The integer at ``$.a.b`` of a JSON object text, else NULL."""
    token = F.get_json_object(text, "$." + ".".join(path))
    return F.when(_integer_check(token, text, path, compact), token.try_cast("bigint"))


def by_value(text: Column) -> Column:
    """JSON text with every number outside strings written by its value, so that
    ``1.0E7`` and ``10000000`` read alike."""
    string, number = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', r"-?[0-9][0-9.eE+-]*"
    parts = F.regexp_extract_all(text, F.lit(f'({string}|{number}|[^"0-9-]+)'), F.lit(1))

    def value(part: Column) -> Column:
        # The decimal tells long integers apart, the double very small and large numbers.
        exact, wide = part.try_cast("decimal(38,18)"), part.try_cast("double") + F.lit(0.0)
        return F.concat_ws("~", exact.cast("string"), wide.cast("string"))

    return F.array_join(F.transform(parts, lambda p: F.when(p.rlike("^-?[0-9]"), value(p)).otherwise(p)), "")
