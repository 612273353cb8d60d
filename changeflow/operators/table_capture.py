"""Capture of any table from two exports, with its own key and columns.

The exports are compared by digests: one shuffle carries keys and 16-byte digests
and finds the changed keys, and whether the key fits at all. Only then are row
images built, for changed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.operators.capture import image_json, image_struct, include_tables
from changeflow.session import work_dir


def _image(export: DataFrame) -> Column:
    return image_json(image_struct(export, export.columns))


def _digests(export: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    """Per row its key and the digest of its image; -0.0 counts as 0.0."""
    plain = lambda c, t: F.when(c == 0, F.lit(0).cast(t)).otherwise(c) if t in ("double", "float") else c
    rows = export.select(*[plain(F.col(f"`{c}`"), t).alias(c) for c, t in export.dtypes])
    digest = F.unhex(F.md5(_image(rows)))
    return rows.select(F.struct(*keys).alias("_key"), digest.alias("_digest"), F.lit(side).alias("_side"))


def compare(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: whether it is in either export and whether its rows differ there,
    as ``in_old, in_new, changed``, and ``repeated`` and ``conflict`` for keys on
    several rows, or on unlike rows, of one export."""
    rows = _digests(old, keys, "old").unionByName(_digests(new, keys, "new"))
    of = lambda side: F.when(F.col("_side") == side, F.col("_digest"))
    per_key = rows.groupBy("_key").agg(
        *[f(of(side)).alias(f"{name}_{side}") for side in ("old", "new") for name, f in (("least", F.min), ("most", F.max), ("n", F.count))]
    )
    return per_key.select(
        "_key", (F.col("n_old") > 0).alias("in_old"), (F.col("n_new") > 0).alias("in_new"),
        (~F.col("most_old").eqNullSafe(F.col("most_new"))).alias("changed"),
        ((F.col("n_old") > 1) | (F.col("n_new") > 1)).alias("repeated"),
        (~F.col("least_old").eqNullSafe(F.col("most_old")) | ~F.col("least_new").eqNullSafe(F.col("most_new"))).alias("conflict"),
    )


def capture_table(old: DataFrame, new: DataFrame, topic: str, keys: Sequence[str] = ()) -> DataFrame:
    """Events of one table: a snapshot of ``old``, then what changed up to ``new``.

    ``keys`` are the key columns, by default the first one. Snapshot events have op
    ``r`` and ``to_version`` 1, changes op ``c``, ``u`` or ``d`` and ``to_version`` 2.
    Images hold all columns of the table with nulls written, times as epoch
    microseconds. NaN equals NaN. Rows that occur several times count once. A null
    in a key column or unlike rows with one key raise ``ValueError``.
    """
    keys = list(keys) or old.columns[:1]
    work_dir(old.sparkSession)  # the checkpoint needs the shared folder
    found = compare(old, new, keys).checkpoint()
    has_null = F.greatest(*[F.col(f"_key.`{k}`").isNull() for k in [*keys, keys[0]]])
    null, conflict, repeated = found.agg(F.max(has_null), F.max("conflict"), F.max("repeated")).first()
    if null or conflict:
        raise ValueError(f"{topic}: {'null' if null else 'conflicting'} values in key {', '.join(keys)}")

    def images(export: DataFrame, name: str) -> DataFrame:
        rows = export.dropDuplicates(keys) if repeated else export
        return rows.select(F.struct(*keys).alias("_key"), _image(export).alias(name))

    key, none = F.to_json("_key").alias("key_json"), F.lit(None).cast("string")
    snapshot = images(old, "after_json").select(
        F.lit(1).alias("to_version"), key, F.lit("r").alias("op"), none.alias("before_json"), "after_json"
    )
    op = F.when(~F.col("in_old"), "c").when(~F.col("in_new"), "d").otherwise("u")
    changed = found.where("changed").select("_key", op.alias("op"))
    # Each export meets the changed keys first, so unchanged images go no further.
    before, after = (images(export, name).join(changed, "_key") for export, name in ((old, "before_json"), (new, "after_json")))
    pairs = before.unionByName(after, allowMissingColumns=True).groupBy("_key").agg(
        *[F.max(c).alias(c) for c in ("op", "before_json", "after_json")]
    )
    changes = pairs.select(F.lit(2).alias("to_version"), key, "op", "before_json", "after_json")
    return snapshot.unionByName(changes).select(F.lit(topic).alias("topic"), "*")


def capture_listed(
    exports: dict[str, tuple[DataFrame, DataFrame]], include: str = "", prefix: str = "shopdb",
    keys: dict[str, Sequence[str]] | None = None, schema: str = "public",
) -> DataFrame:
    """Events of every table that the allow-list ``include`` admits, see
    :func:`changeflow.operators.capture.include_tables`.

    ``exports`` holds an older and a newer export per table name, ``keys`` the key
    columns of those tables whose key isn't the first column. At least one table
    has to be admitted.
    """
    spark = next(iter(exports.values()))[0].sparkSession
    names = spark.createDataFrame([(schema, name) for name in exports], "table_schema string, table_name string")
    admitted = sorted((r.table_name, r.topic) for r in include_tables(names, include, prefix).collect())  # one row per table
    if not admitted:
        raise ValueError(f"no table matches {include!r}")
    events = [capture_table(*exports[name], topic, (keys or {}).get(name, ())) for name, topic in admitted]
    for more in events[1:]:
        events[0] = events[0].unionByName(more)
    return events[0]
