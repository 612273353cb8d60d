"""Decoding message bytes as text, as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def raw_text(value: Column) -> Column:
    """Bytes reinterpreted as a string without any check (NULL stays NULL)."""
    return value.cast("string")


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8; NULL for a NULL value."""
    return F.is_valid_utf8(raw_text(value))


def strict_text(value: Column) -> Column:
    """Strict decode: NULL where the bytes are not valid UTF-8."""
    return F.try_validate_utf8(raw_text(value))


def lenient_text(value: Column) -> Column:
    """Lenient decode: each maximal invalid byte sequence becomes U+FFFD.

    One bad record never fails the query; NULL stays NULL.
    """
    return F.make_valid_utf8(raw_text(value))


def label(value: Column) -> Column:
    """``TOMBSTONE`` for a NULL value, else ``VALUE: `` and the text."""
    return F.when(value.isNull(), F.lit("TOMBSTONE")).otherwise(
        F.concat(F.lit("VALUE: "), lenient_text(value))
    )
