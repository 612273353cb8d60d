"""Flatten topics of a change feed into Parquet files until stopped.

    python -m changeflow.ingest OUTPUT CHECKPOINT --topic NAME --servers HOST:PORT
    python -m changeflow.ingest OUTPUT CHECKPOINT --lake --topic NAME,NAME --servers HOST:PORT

The first form writes one topic's history. With ``--lake`` OUTPUT takes the histories of
all the topics, the records that couldn't be parsed, and the current rows.

Reading starts at the earliest record and, after a restart with the same
CHECKPOINT, where it left off. ``--files FOLDER`` reads records that arrive as
Parquet files instead of a Kafka topic.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from changeflow.session import start
from changeflow.sources.feed import read_feed_stream, read_kafka_stream
from changeflow.streaming import lake
from changeflow.streaming.jobs import bronze_to_parquet


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="changeflow.ingest", description=__doc__.splitlines()[0])
    parser.add_argument("output")
    parser.add_argument("checkpoint")
    parser.add_argument("--topic", required=True, help="with --lake one or more, separated by commas")
    parser.add_argument("--lake", action="store_true", help="also keep rejected records and the current state")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers")
    source.add_argument("--files", help="folder in which records arrive as Parquet files")
    parser.add_argument("--mode", choices=("wrapped", "bare", "auto"), default="wrapped")
    parser.add_argument("--key", default="id", help="integer field of the row images that is the key")
    parser.add_argument("--once", action="store_true", help="stop when all that is there has been read")
    args = parser.parse_args(argv)
    spark = start(f"ingest-{args.topic}")
    if args.files:
        feed = read_feed_stream(spark, args.files)
    else:
        feed = read_kafka_stream(spark, servers=args.servers, topic=args.topic, group_prefix="changeflow")
    if args.lake:
        feed = feed.where(F.col("topic").isin(args.topic.split(",")))
        spark.streams.resetTerminated()
        records = lake.ingest_records(feed, args.output, args.checkpoint, args.once)
        if args.once:
            records.awaitTermination()
        lake.follow_state(spark, args.output, args.checkpoint, args.once)
        while spark.streams.active:
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
        return
    bronze_to_parquet(
        feed, args.output, args.checkpoint, args.topic, args.mode, available_now=args.once, key=args.key
    ).awaitTermination()


if __name__ == "__main__":
    main()
