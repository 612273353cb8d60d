"""Spark schemas of the feed, the bronze history, rejects and polls."""

from pyspark.sql import types as T

#: Records as Spark's Kafka source delivers them.
FEED = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

#: One row per change, nothing applied. Times stay integers: ``ts_ns`` is
#: exact to the nanosecond, which a Spark timestamp cannot hold.
BRONZE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("before_json", T.StringType()),
        T.StructField("after_json", T.StringType()),
        T.StructField("source_json", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("ts_ns", T.LongType()),
    ]
)

BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

#: Records bronze ingestion drops, with the reason.
REJECTS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)

#: Recorded checks of a capture connector: the service root, then its status.
POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("connector", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("service_http", T.IntegerType()),
        T.StructField("status_http", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

#: The fields of a customer row image, in the order capture writes them.
CUSTOMER_IMAGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("balance_cents", T.LongType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("notes", T.StringType()),
        T.StructField("prefs", T.StringType()),
        T.StructField("updated_at", T.LongType()),
    ]
)

CUSTOMER_FIELDS = [f.name for f in CUSTOMER_IMAGE.fields]
