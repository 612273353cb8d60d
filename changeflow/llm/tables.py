"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeflow.session import new_folder


def saved(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as Parquet to a new folder below ``spark.checkpoint.dir``
    and read it from there. Like ``checkpoint()`` it cuts the lineage, so a lost
    executor repeats nothing before it. Besides, Spark then knows the table's
    size, and loops don't pile up what the optimizer has inferred earlier."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
