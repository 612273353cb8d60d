"""Readers for feeds and tables: Parquet files, file streams, Kafka, JDBC.

Paths, servers, topics and tables are always arguments. The Kafka and S3
helpers build the options Spark's connectors take; the connector jars
themselves come with the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.schemas import FEED


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A bounded read of every retained record stored as Parquet files in
    the Kafka source schema (a backfill or replay)."""
    return spark.read.schema(FEED).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Parquet files of ``schema`` arriving in a folder, as a stream.

    A new query reads every file already present first (the file-source
    counterpart of starting from the earliest offset), then new files. A
    path naming a single file watches its folder for that file name.
    ``min_partitions`` spreads each micro-batch over that many tasks, as the
    Kafka source's ``minPartitions`` does for large topic partitions.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        df = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        df = reader.parquet(path)
    return df.repartition(min_partitions) if min_partitions else df


def read_feed_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Records arriving as Parquet files in the Kafka source schema."""
    return read_table_stream(spark, path, FEED, max_files_per_trigger, min_partitions)


def kafka_options(
    servers: str,
    topic: str,
    group_prefix: str,
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` reading one topic.

    New queries replay all retained history (``earliest``; Spark streams
    default to ``latest``). Offsets are tracked in the query checkpoint,
    not in consumer groups, so ``groupIdPrefix`` only names the consumers.
    ``min_partitions`` splits large topic partitions over more tasks.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "groupIdPrefix": group_prefix,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    opts.update(extra or {})
    return opts


def read_kafka_stream(spark: SparkSession, **kwargs) -> DataFrame:
    """The Kafka source: key, value, topic, partition, offset, timestamp."""
    return spark.readStream.format("kafka").options(**kafka_options(**kwargs)).load()


def read_kafka_batch(spark: SparkSession, **kwargs) -> DataFrame:
    """A bounded Kafka read from the earliest to the latest offsets."""
    opts = kafka_options(**kwargs)
    opts.setdefault("endingOffsets", "latest")
    return spark.read.format("kafka").options(**opts).load()


def s3_settings(
    endpoint: str, region: str | None = None, path_style: bool = True
) -> dict[str, str]:
    """Spark settings for an S3-compatible object store (``s3a://`` paths).

    Credentials are not set here: the default provider chain reads them from
    the environment or the instance profile.
    """
    conf = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
    }
    if region:
        conf["spark.hadoop.fs.s3a.endpoint.region"] = region
    return conf


def read_jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A parallel read of a source table split on a numeric key column, for
    an initial snapshot."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
