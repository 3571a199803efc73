"""Timestamp arithmetic for vessel-local times.

Timestamps are `timestamp_ntz`. Spark's `date_trunc`, `date_format` and `timestamp_diff` first convert
them to the session time zone, which shifts values that fall in a daylight-saving gap. The expressions
here are independent of the session time zone. Durations are integer microseconds, so sums are exact
regardless of aggregation order.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattwake.functions.numbers import to_column

EPOCH = datetime(1970, 1, 1)
MICROS_PER_MS = 1000
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600


def seconds_to_micros(duration_seconds: float) -> int:
    """Convert seconds to microseconds, for comparison with `micros_between`."""
    return round(duration_seconds * MICROS_PER_SECOND)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a datetime as a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, or null if either is null."""
    return (
        (to_column(end) - to_column(start)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("long")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the microseconds since 1970-01-01, without time zone conversion."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add an integer number of microseconds to a timestamp."""
    return to_column(timestamp) + F.expr("INTERVAL '0.000001' SECOND") * micros


def seconds(duration_micros: Column | str) -> Column:
    """Convert microseconds to fractional seconds."""
    return to_column(duration_micros) / float(MICROS_PER_SECOND)


def hours(duration_micros: Column | str) -> Column:
    """Convert microseconds to fractional hours."""
    return seconds(duration_micros) / SECONDS_PER_HOUR


def to_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return to_column(timestamp).cast("date")


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or only the start date if `end` is earlier."""
    epoch_days = F.sequence(
        F.unix_date(to_date(start)), F.unix_date(to_date(F.greatest(start, end)))
    )
    return F.transform(epoch_days, lambda day: F.date_from_unix_date(day))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(to_date(timestamp), "month")


def truncate_to_day(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the day."""
    return to_date(timestamp).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return truncate_to_day(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def truncate_to_minute(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return truncate_to_day(timestamp) + F.make_dt_interval(
        hours=F.hour(timestamp), mins=F.minute(timestamp)
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format as ISO 8601 with a 'T' separator and six fractional digits, omitted for whole seconds."""
    text = F.replace(to_column(timestamp).cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        text.contains("."), F.rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)
