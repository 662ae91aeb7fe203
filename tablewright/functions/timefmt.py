"""Time-of-day arithmetic on epoch seconds that does not depend on the session time zone.

The log's day and time are rendered at a fixed offset (+08:00 by default). Doing the shift on
epoch seconds and building the strings from integer parts keeps the result identical whatever
``spark.sql.session.timeZone`` the caller's session uses, and stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def local_seconds(epoch_seconds: Column, offset_seconds: int) -> Column:
    return epoch_seconds + F.lit(offset_seconds)


def _days(local_secs: Column) -> Column:
    return F.floor(local_secs / SECONDS_PER_DAY).cast("int")


def day_string(local_secs: Column) -> Column:
    """``yyyy-MM-dd`` of local epoch seconds."""
    return F.date_from_unix_date(_days(local_secs)).cast("string")


def datetime_string(local_secs: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of local epoch seconds.

    The value is built as a ``TIMESTAMP_NTZ`` (midnight of the day plus the seconds of the
    day), whose text form does not depend on the session time zone.
    """
    midnight = F.date_from_unix_date(_days(local_secs)).cast("timestamp_ntz")
    return (midnight + F.make_dt_interval(secs=F.pmod(local_secs, F.lit(SECONDS_PER_DAY)))).cast("string")


def time_string(local_secs: Column) -> Column:
    """``HH:mm:ss`` of local epoch seconds."""
    return F.substring(datetime_string(local_secs), 12, 8)


def parse_offset(offset: str) -> int:
    """Seconds east of UTC for an offset written ``+08:00`` or ``+0800``."""
    sign = -1 if offset.startswith("-") else 1
    digits = offset.lstrip("+-").replace(":", "")
    return sign * (int(digits[:2]) * 3600 + int(digits[2:4]) * 60)
