"""UTC calendar buckets computed from epoch arithmetic.

The buckets do not depend on the session time zone: an hour is the epoch
second rounded down to a multiple of 3600, a day the epoch day number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    return F.unix_millis(ts)


def hour_of_ms(ms: Column) -> Column:
    """UTC hour (as a timestamp) holding an epoch-millisecond instant."""
    return F.timestamp_seconds(F.floor(ms / F.lit(3_600_000)) * F.lit(3600))


def hour_of(ts: Column) -> Column:
    """UTC hour (as a timestamp) holding a timestamp."""
    return hour_of_ms(epoch_ms(ts))


def day_of_ms(ms: Column) -> Column:
    """UTC calendar day holding an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def day_of_us(us: Column) -> Column:
    """UTC calendar day holding an epoch-microsecond instant."""
    return F.date_from_unix_date(F.floor(us / F.lit(86_400_000_000)).cast("int"))


def day_of(ts: Column) -> Column:
    """UTC calendar day holding a timestamp."""
    return day_of_ms(epoch_ms(ts))


def micros_to_timestamp(us: Column) -> Column:
    return F.timestamp_micros(us)


def millis_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)
