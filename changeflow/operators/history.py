"""A stored change history that is rewritten in place: packed, or cleared of data.

The history is a table partitioned by day. A rewrite reads the days concerned, writes
them to a new folder, and only when all of it is written points each day of the table
there (``ALTER TABLE ... SET LOCATION``). Readers therefore see a day's old files or its
new ones, never both or neither, and a failed run leaves the table as it was. Nothing else
may write to those days meanwhile. Replaced folders stay, for running readers, but are no
longer part of the table; the functions return them, to be removed when nobody reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.json import integer_path
from changeflow.functions.times import day_of_us
from changeflow.operators.deltas import canonical_json
from changeflow.schemas import BRONZE, BRONZE_COLUMNS

#: Day of rows without a time.
NO_DAY = "none"


def create(spark: SparkSession, name: str, folder: str, rows: DataFrame, files: int | None = None) -> None:
    """Make the history table ``name`` in ``folder``, which has to be new, from rows with
    the bronze columns. With ``files`` each day is spread over so many files at most."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE)
    spark.sql(f"CREATE TABLE {name} ({columns}, day string) USING parquet PARTITIONED BY (day) LOCATION '{folder}'")
    dated = rows.select(*BRONZE_COLUMNS, F.coalesce(day_of_us(F.col("ts_us")).cast("string"), F.lit(NO_DAY)).alias("day"))
    (dated.repartition(files) if files else dated).write.mode("append").insertInto(name)


def read(spark: SparkSession, name: str) -> DataFrame:
    """All rows, with ``day`` as a date."""
    return spark.table(name).select(day_of_us(F.col("ts_us")).alias("day"), *BRONZE_COLUMNS)


def files_per_day(spark: SparkSession, name: str) -> DataFrame:
    """``day, files, bytes`` as the table has them now. Reads file footers only."""
    files = spark.table(name).select("day", "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy("day").agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def _locations(spark: SparkSession, name: str, days: list[str]) -> list[str]:
    def of(day: str) -> str:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION (day = '{day}')").where("col_name = 'Location'")
        return rows.first().data_type

    return [of(day) for day in days]


def _replace(spark: SparkSession, name: str, folder: str, rows: DataFrame, days: list[str]) -> list[str]:
    """Write ``rows``, all that ``days`` shall hold, and switch the days over."""
    rows.write.partitionBy("day").parquet(folder)
    replaced = _locations(spark, name, days)
    for day in days:
        spark.sql(f"ALTER TABLE {name} PARTITION (day = '{day}') SET LOCATION '{folder}/day={day}'")
    return replaced


def compact(spark: SparkSession, name: str, folder: str, file_bytes: int = 256 << 20) -> list[str]:
    """Rewrite the days that have more files than ``file_bytes`` a file calls for, into the
    new folder ``folder``. Returns the folders replaced; none if there was nothing to do.

    Rows are moved by the file they come from, so that a day is dealt out evenly whatever
    its keys are.
    """
    wanted = F.ceil(F.col("bytes") / file_bytes).cast("int")
    found = files_per_day(spark, name).withColumn("wanted", wanted).where("files > wanted")
    days = {r.day: r.wanted for r in found.collect()}  # a row for each day
    if not days:
        return []
    plan = F.broadcast(spark.createDataFrame(list(days.items()), "day string, wanted int"))
    origin = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    rows = spark.table(name).select(*BRONZE_COLUMNS, "day", origin.alias("_origin")).join(plan, "day")
    packed = rows.repartition(sum(days.values()), "day", F.pmod("_origin", "wanted")).select(*BRONZE_COLUMNS, "day")
    return _replace(spark, name, folder, packed, list(days))


def _owner(image: Column) -> Column:
    return F.coalesce(integer_path(image, ["id"]), F.col("id"))


def erase(spark: SparkSession, name: str, folder: str, ids: DataFrame) -> list[str]:
    """Leave nothing but ``{"id":N}`` of every row image that belongs to one of ``ids``.

    An image belongs to the integer ``id`` in it, or without one to the row's. Rows stay,
    and so do their other columns. Only days with such images are rewritten, into the new
    folder ``folder``; a second run finds none. Returns the folders replaced, which still
    hold the erased data and should be removed.
    """
    ids = ids.select(F.col("id").alias("_id")).where("_id is not null").distinct()
    table = spark.table(name)
    sides = ("before_json", "after_json")
    owned = table.select("day", F.explode(F.array(*[F.struct(_owner(F.col(c)).alias("_id"), F.col(c).alias("image")) for c in sides])).alias("x"))
    left = canonical_json(F.col("x.image")) != F.to_json(F.struct(F.col("x._id").alias("id")))
    days = [r.day for r in owned.where(left).select("day", "x._id").join(ids, "_id", "left_semi").select("day").distinct().collect()]
    if not days:
        return []
    rows = table.where(F.col("day").isin(days))
    for side in sides:
        gone = F.when(F.col("_id").isNotNull() & F.col(side).isNotNull(), F.to_json(F.struct(F.col("_id").alias("id"))))
        joined = rows.join(ids, _owner(F.col(side)) == F.col("_id"), "left")
        rows = joined.withColumn(side, F.coalesce(gone, F.col(side))).drop("_id")
    return _replace(spark, name, folder, rows.select(*BRONZE_COLUMNS, "day"), days)
