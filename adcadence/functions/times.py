"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from adcadence.functions.columns import column, floor_div, truncating_div

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def epoch_micros(time: Column | str) -> Column:
    """Return the microseconds since the Unix epoch."""
    return truncating_div(column(time) - timestamp_literal(EPOCH), F.lit(MICROSECOND))


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor_div(epoch_micros(time), width // MICROSECOND)


def epoch_millis(time: Column | str) -> Column:
    """Return the milliseconds since the Unix epoch, rounded down."""
    return time_bucket(time, timedelta(milliseconds=1))


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    hour = timedelta(hours=1)
    return timestamp_literal(EPOCH) + F.lit(hour) * time_bucket(time, hour)


def day_of(time: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return column(time).cast("date")


def date_in(col_name: str, dates: set[str | None]) -> Column:
    """Build a date filter that supports predicate pushdown; ``None`` matches null dates."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(dates - {None}))
    predicate = F.expr(f"{col_name} IN ({literals})") if literals else F.lit(False)
    return predicate | F.isnull(col_name) if None in dates else predicate


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(day_of(time), "week")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(day_of(time), "month")
