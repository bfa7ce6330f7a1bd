"""Receive timestamps and time buckets, using integer arithmetic to stay independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
_MAX_MS = 4e18


def receive_ms(recv_unix: Column) -> Column:
    """Convert epoch seconds to truncated epoch milliseconds, clamping so that overflow cannot fail the job."""
    return F.least(
        F.greatest(recv_unix * SECOND_MS, F.lit(-_MAX_MS)), F.lit(_MAX_MS)
    ).cast("bigint")


def time_bucket(epoch_time: Column, width: int | Column = MINUTE_MS) -> Column:
    """Return the start of the bucket ``[start, start + width)`` containing ``epoch_time``."""
    return epoch_time - F.pmod(epoch_time, F.lit(width))


def bucket_number(epoch_time: Column, width: int) -> Column:
    """Return the index of the bucket containing ``epoch_time``, counted from the epoch."""
    return F.call_function("div", time_bucket(epoch_time, width), F.lit(width))


def utc_day(time_ms: Column) -> Column:
    return F.date_from_unix_date(bucket_number(time_ms, DAY_MS).try_cast("int"))


def to_epoch_ms(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding half up."""
    return bucket_number(F.unix_micros(timestamp) + 500, 1000)


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 UTC with microsecond precision, e.g. ``2024-01-31T09:05:00.000000Z``."""
    micros = F.unix_micros(timestamp)

    def format_part(unit_micros: int, modulus: int, width: int) -> Column:
        return F.lpad(
            F.pmod(bucket_number(micros, unit_micros), F.lit(modulus)).cast("string"),
            width,
            "0",
        )

    day = utc_day(bucket_number(micros, 1000)).cast("string")
    time = F.concat_ws(
        ":",
        format_part(HOUR_MS * 1000, 24, 2),
        format_part(MINUTE_MS * 1000, 60, 2),
        format_part(10**6, 60, 2),
    )
    return F.concat(
        day, F.lit("T"), time, F.lit("."), format_part(1, 10**6, 6), F.lit("Z")
    )


def cyclic_time_features(bucket_ms: Column) -> dict[str, Column]:
    """Return sine/cosine encodings of the UTC minute and integer hour, so that 23:59 is adjacent to 00:00."""
    minute = 2 * math.pi * F.pmod(bucket_number(bucket_ms, MINUTE_MS), F.lit(60)) / 60
    hour = 2 * math.pi * F.pmod(bucket_number(bucket_ms, HOUR_MS), F.lit(24)) / 24
    return {
        "min_sin": F.sin(minute),
        "min_cos": F.cos(minute),
        "hour_sin": F.sin(hour),
        "hour_cos": F.cos(hour),
    }
