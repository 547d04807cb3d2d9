"""Calendar arithmetic on local timestamps.

Nothing here converts a ``timestamp_ntz`` to a zoned timestamp (as ``date_trunc`` does), so the
session's time zone and daylight saving have no effect and every day has 24 hours.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
WEEKEND_DAYS = (5, 6)


def add_hours(start: Column, hours: Column | int) -> Column:
    """Add whole hours to a date or local timestamp, rolling over into later days as needed."""
    return start.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hours))


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return add_hours(timestamp.cast("date"), F.hour(timestamp))


def to_epoch_hour(timestamp: Column) -> Column:
    """Convert ``timestamp`` to whole hours since 1970-01-01 00:00."""
    return F.unix_date(timestamp.cast("date")).cast("bigint") * HOURS_PER_DAY + F.hour(
        timestamp
    )


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a ``to_epoch_hour`` value to the local timestamp at the start of that hour."""
    return add_hours(F.lit("1970-01-01"), epoch_hour.cast("int"))


def encode_cyclical(value: Column, period: int) -> tuple[Column, Column]:
    """Encode ``value`` as sine and cosine, so the end of a period wraps around to its start."""
    angle = value * math.tau / period
    return F.sin(angle), F.cos(angle)


def calendar_columns(date: Column, hour: Column) -> dict[str, Column]:
    """Return date, hour, weekday (Monday = 0), weekend flag and cyclical hour/weekday encodings."""
    day_of_week = F.weekday(date)
    hour_sin, hour_cos = encode_cyclical(hour, HOURS_PER_DAY)
    day_sin, day_cos = encode_cyclical(day_of_week, DAYS_PER_WEEK)
    return {
        "obs_date": date,
        "hour": hour,
        "day_of_week": day_of_week,
        "is_weekend": F.when(day_of_week.isin(*WEEKEND_DAYS), 1).otherwise(0),
        "hour_sin": hour_sin,
        "hour_cos": hour_cos,
        "day_of_week_sin": day_sin,
        "day_of_week_cos": day_cos,
    }


def calendar_columns_from_timestamp(timestamp: Column) -> dict[str, Column]:
    """Derive ``calendar_columns`` from a local timestamp."""
    return calendar_columns(timestamp.cast("date"), F.hour(timestamp))
