"""Date and time arithmetic on timestamps without a time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts hours around daylight saving transitions. These helpers are independent of that time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    substring,
    timestamp_add,
    trunc,
    unix_date,
    when,
)

from wattledger.functions import ColumnOrName, as_column

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(calendar_date(timestamp), "month")


def add_hours(timestamp: ColumnOrName, hours: Column | int) -> Column:
    """Add a whole number of hours to a timestamp."""
    return as_column(timestamp) + lit(hours).cast("interval hour")


def to_epoch_hours(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return _day_start_epoch_hours(timestamp) + F.hour(timestamp)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(timestamp_literal(_EPOCH), to_epoch_hours(timestamp))


def parse_leading_hour(raw_hour: ColumnOrName) -> Column:
    """Parse the hour from the first two characters of an integer, or return null outside 0 to 23.

    Some sources use HHMM format, so 1300 means hour 13.
    """
    raw_hour = as_column(raw_hour)
    prefix = substring(raw_hour.cast("string"), 1, 2).cast("int")
    return when(raw_hour.between(0, 23), raw_hour).when(prefix.between(0, 23), prefix)


def at_hour(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the start of ``hour`` on ``day``, which may be a date or a timestamp."""
    return add_hours(
        timestamp_literal(_EPOCH), _day_start_epoch_hours(day) + as_column(hour)
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from ``start`` to ``end`` in fractional hours."""
    return _seconds_between(start, end).cast("double") / 3600


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp, interpreted as UTC, to microseconds since the Unix epoch."""
    return (_seconds_between(timestamp_literal(_EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return timestamp_add("MICROSECOND", micros, timestamp_literal(_EPOCH))


def _day_start_epoch_hours(day: ColumnOrName) -> Column:
    return unix_date(calendar_date(day)).cast("bigint") * HOURS_PER_DAY


def _seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(19,6)")
