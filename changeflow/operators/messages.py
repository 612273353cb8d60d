"""Raw message views: text, labels and archive lines. Nothing is parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.text import label, lenient_text


def text_values(feed: DataFrame) -> DataFrame:
    """Every value as text, invalid bytes replaced; NULL for a tombstone."""
    return feed.select(lenient_text(F.col("value")).alias("value"))


def drop_tombstones(feed: DataFrame) -> DataFrame:
    """Records whose value is not NULL; empty values are not tombstones."""
    return feed.where(F.col("value").isNotNull())


def nonnull_text_values(feed: DataFrame) -> DataFrame:
    """Every non-tombstone value as text."""
    return text_values(drop_tombstones(feed))


def labels(feed: DataFrame) -> DataFrame:
    """``TOMBSTONE`` or ``VALUE: `` plus the text, one row per record."""
    return feed.select(label(F.col("value")).alias("label"))


def archive_lines(feed: DataFrame) -> DataFrame:
    """The lines a text archive of the non-tombstone values holds.

    A value holding line feeds becomes several lines, split at each one.
    """
    return nonnull_text_values(feed).select(
        F.explode(F.split(F.col("value"), "\n", -1)).alias("value")
    )
