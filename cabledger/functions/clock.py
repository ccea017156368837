"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format``, ``timestampdiff`` and ``window`` convert through the session time
zone, which shifts timestamps that fall in a daylight saving gap. These helpers avoid that
conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    hour,
    lit,
    lpad,
    minute,
    pmod,
    trunc,
    weekday,
)

from cabledger.functions import ColumnOrName, as_column

# Durations in microseconds, the unit returned by ``to_micros``.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01 00:00."""
    return call_function(
        "div", as_column(timestamp) - expr(_EPOCH), expr(_ONE_MICROSECOND)
    )


def from_micros(micros: ColumnOrName) -> Column:
    return expr(_EPOCH) + expr(_ONE_MICROSECOND) * as_column(micros)


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, toward negative infinity."""
    value = as_column(value)
    return value - pmod(value, lit(step))


def add_minutes(timestamp: ColumnOrName, minutes: Column | int) -> Column:
    return as_column(timestamp) + expr("INTERVAL '1' MINUTE") * minutes


def to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(to_date(timestamp), "month")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return to_date(timestamp).cast("timestamp_ntz")


def hour_floor(timestamp: ColumnOrName) -> Column:
    return add_minutes(truncate_to_day(timestamp), hour(timestamp) * 60)


def iso_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(to_date(timestamp)) + 1


def format_minute_of_day(minute_of_day: ColumnOrName) -> Column:
    """Format minutes since midnight (0 to 1439) as ``HH:mm``."""
    minute_of_day = as_column(minute_of_day)
    hours = (minute_of_day / 60).cast("int").cast("string")
    minutes = (minute_of_day % 60).cast("string")
    return concat(lpad(hours, 2, "0"), lit(":"), lpad(minutes, 2, "0"))


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format the timestamp's time of day as ``HH:mm``."""
    return format_minute_of_day(hour(timestamp) * 60 + minute(timestamp))
