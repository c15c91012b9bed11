"""Dates and day counts from epoch timestamps. Always uses UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchlens.functions.numeric import as_column, floor_div

MILLIS_PER_DAY = 86_400_000
TICKS_PER_SECOND = {"s": 1, "ms": 1_000, "us": 1_000_000, "ns": 1_000_000_000}


def to_millis(epoch: Column | str, unit: str) -> Column:
    """Convert an epoch timestamp in ``unit`` (s, ms, us or ns) to epoch milliseconds, rounding down."""
    if unit not in TICKS_PER_SECOND:
        raise ValueError(
            f"Unknown epoch unit {unit!r}; expected one of {', '.join(TICKS_PER_SECOND)}."
        )
    ticks = TICKS_PER_SECOND[unit]
    if ticks > 1_000:
        return floor_div(epoch, F.lit(ticks // 1_000))
    return as_column(epoch) if unit == "ms" else as_column(epoch) * 1_000


def truncate_to_second(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, rounded down to the second."""
    return F.timestamp_seconds(F.floor(as_column(millis) / 1_000))


def epoch_day(millis: Column | str) -> Column:
    """Convert epoch milliseconds to days since 1970-01-01."""
    return F.floor(as_column(millis) / MILLIS_PER_DAY).cast("int")


def utc_date(millis: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(millis))


def utc_year(millis: Column | str) -> Column:
    return F.year(utc_date(millis))


def calendar_days(start_millis: Column | str, end_millis: Column | str) -> Column:
    """Return the difference in calendar days: 23:50 to 00:10 the next day is 1."""
    return epoch_day(end_millis) - epoch_day(start_millis)


def elapsed_days(start_millis: Column | str, end_millis: Column | str) -> Column:
    """Return the number of full 24-hour periods elapsed: 23:50 to 00:10 the next day is 0."""
    return epoch_day(as_column(end_millis) - as_column(start_millis))
