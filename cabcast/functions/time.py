"""Time expressions: parsing, durations, windows and calendar features.

All of them are native Catalyst expressions, so they stay inside
whole-stage code generation.  Times are UTC wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcast.functions.util import col

# The one text layout trip times arrive in.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Hours flagged as rush hour and as late night, and the weekend days
# (Spark's dayofweek: 1 = Sunday ... 7 = Saturday).
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
LATE_NIGHT_HOURS = (22, 23, 0, 1, 2, 3)
WEEKEND_DAYS = (1, 7)

WINDOW_MINUTES = 15


# The exact text layout of TIME_FORMAT, as a regular expression.
TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_ts(c) -> Column:
    """Text to timestamp; any text not in ``yyyy-MM-dd HH:mm:ss`` gives null.

    The layout is checked with a regular expression and the text is then
    cast natively, which rejects impossible dates and times (month 13,
    February 30, hour 25).  This equals a strict ``try_to_timestamp`` with
    the pattern but costs far less per row, which matters because the
    optimizer repeats the parse in every filter that reads the time.
    """
    text = col(c)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp"))


def format_ts(c) -> Column:
    """Timestamp to ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(col(c), TIME_FORMAT)


def duration_seconds(start, end) -> Column:
    """Whole-second difference ``end - start`` as a long."""
    return F.unix_timestamp(col(end)) - F.unix_timestamp(col(start))


def duration_minutes(start, end) -> Column:
    """Whole-second difference divided by 60."""
    return duration_seconds(start, end) / F.lit(60.0)


def speed_mph(miles, start, end) -> Column:
    """Miles per hour; null when the duration is not positive or an input is missing."""
    seconds = duration_seconds(start, end)
    distance = col(miles)
    return F.when((seconds > 0) & ~F.isnan(distance), distance / (seconds / F.lit(3600.0)))


def tip_pct(tip, fare) -> Column:
    """Tip as a percentage of the fare; null unless the fare is positive."""
    fare_c = col(fare)
    return F.when((fare_c > 0) & ~F.isnan(fare_c), F.lit(100.0) * col(tip) / fare_c)


def window_seconds(ts, minutes: int = WINDOW_MINUTES) -> Column:
    """Start of the tumbling window holding ``ts``, as epoch seconds.

    Windows are aligned to the epoch, hence to the hour for any length
    that divides 60 minutes.
    """
    width = minutes * 60
    return F.floor(F.unix_timestamp(col(ts)) / F.lit(width)) * F.lit(width)


def window_start(ts, minutes: int = WINDOW_MINUTES) -> Column:
    """Start of the tumbling window holding ``ts``, as a timestamp."""
    return F.timestamp_seconds(window_seconds(ts, minutes))


def calendar_parts(ts) -> dict[str, Column]:
    """Hour, weekday (1 = Sunday), ``yyyy-MM`` month and year of a timestamp."""
    t = col(ts)
    return {
        "hour": F.hour(t),
        "dayofweek": F.dayofweek(t),
        "month": F.date_format(t, "yyyy-MM"),
        "year": F.year(t),
    }


def calendar_flags(ts) -> dict[str, Column]:
    """0/1 weekend, rush-hour and late-night flags of a timestamp."""
    t = col(ts)
    return {
        "is_weekend": F.dayofweek(t).isin(*WEEKEND_DAYS).cast("int"),
        "is_rush_hour": F.hour(t).isin(*RUSH_HOURS).cast("int"),
        "is_late_night": F.hour(t).isin(*LATE_NIGHT_HOURS).cast("int"),
    }


def calendar_columns(ts) -> list[Column]:
    """The five calendar model features of a window start, in model order."""
    t = col(ts)
    flags = calendar_flags(t)
    return [
        F.hour(t).alias("hour"),
        F.dayofweek(t).alias("dayofweek"),
        flags["is_weekend"].alias("is_weekend"),
        flags["is_rush_hour"].alias("is_rush_hour"),
        flags["is_late_night"].alias("is_late_night"),
    ]
