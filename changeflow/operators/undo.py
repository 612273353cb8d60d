"""Take back what happened to a table in a period, and keep what came later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import by_value

_FIELDS = "map<string,variant>"


def _fields(image: str) -> Column:
    """The fields of a row image; none where it isn't an object."""
    return F.coalesce(F.from_json(image, _FIELDS), F.from_json(F.lit("{}"), _FIELDS))


def _value(side: str, field: Column) -> Column:
    """A field's value as text that is equal for equal values. A missing field is null."""
    return by_value(F.coalesce(F.to_json(F.try_element_at(side, field)), F.lit("null")))


def undo_period(changes: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """What to write so that changes committed after ``from_ms`` up to ``to_ms`` have no effect.

    One row for each ``id`` that they altered. ``op`` and ``after_json`` are the write:

    - a row that they removed is created again, unless there is one by now;
    - a row that they created is deleted, unless it was edited since;
    - altered fields get their old values back, unless they were edited since. Those
      edited to a third value are listed in ``kept_fields``.

    ``op`` is NULL where nothing is left to do. Without later changes, the writes restore
    the table as of ``from_ms``. ``changes`` are distinct, and the three states come from one
    aggregation, which combines before the shuffle. Images are only parsed for ids with a
    change in the period.
    """
    row = F.struct("lsn", "op", "after_json")
    at = lambda ms: F.max(F.when(F.col("commit_ms") <= ms, row))
    states = changes.groupBy("id").agg(at(from_ms).alias("old"), at(to_ms).alias("bad"), F.max(row).alias("now"))
    states = states.where(~F.col("old").eqNullSafe(F.col("bad")))
    sides = ("old", "bad", "now")
    states = states.select("id", *(F.when(F.col(f"{s}.op") != "d", F.col(s)).alias(s) for s in sides)).where("old is not null or bad is not null")
    states = states.select(
        "id", *(F.col(s).isNotNull().alias(f"in_{s}") for s in sides), F.col("old.after_json").alias("old_json"),
        *(_fields(f"{s}.after_json").alias(s) for s in sides),
    )
    # Fields of the present row come first, in its order.
    names = F.array_distinct(F.flatten(F.array(*(F.map_keys(s) for s in ("now", "old", "bad")))))
    differ = lambda a, b: lambda field: _value(a, field) != _value(b, field)
    states = states.withColumn("names", names).withColumn("changed", F.filter("names", differ("old", "bad")))
    states = states.where("in_old != in_bad or size(changed) > 0")

    all_three = F.col("in_old") & F.col("in_bad") & F.col("in_now")
    edited = F.filter("changed", differ("now", "bad"))
    states = states.withColumn("back", F.when(all_three, F.array_except("changed", edited)))
    kept = F.when(all_three, F.sort_array(F.filter(edited, differ("now", "old")))).otherwise(F.array().cast("array<string>"))

    def restored(source: str, wanted: Column) -> Column:
        there = F.filter(wanted, lambda field: F.array_contains(F.map_keys(source), field))
        return F.transform(there, lambda field: F.struct(field.alias("key"), F.try_element_at(source, field).alias("value")))

    image = F.to_json(F.map_from_entries(F.concat(restored("now", F.array_except("names", "back")), restored("old", F.col("back")))))
    untouched = F.col("in_now") & ~F.exists("names", differ("now", "bad"))
    op = (
        F.when(F.col("in_old") & ~F.col("in_bad") & ~F.col("in_now"), "c")
        .when(~F.col("in_old") & untouched, "d")
        .when(F.size("back") > 0, "u")
    )
    after = F.when(F.col("op") == "c", F.col("old_json")).when(F.col("op") == "u", image)
    return states.withColumn("op", op).select("id", "op", after.alias("after_json"), kept.alias("kept_fields"))
