"""Bucket pickup times into 15-minute slots.

This is not rounding to the nearest quarter-hour: the minute bands are uneven, and published
tables depend on their boundaries. Seconds are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, hour

from cabledger.functions import ColumnOrName, as_column
from cabledger.functions.clock import add_minutes, truncate_to_day, format_minute_of_day

Bands = Sequence[tuple[int, int, int]]

# Each band is (first minute, last minute, slot offset in minutes past the hour), bounds inclusive.
SLOT_BANDS: Bands = ((0, 7, 0), (8, 20, 15), (21, 35, 30), (36, 50, 45), (51, 59, 60))

SLOT_MINUTES = 15
MINUTES_PER_DAY = 24 * 60
SLOTS_PER_DAY = MINUTES_PER_DAY // SLOT_MINUTES


def band_offset(minute: ColumnOrName, bands: Bands = SLOT_BANDS) -> Column:
    """Return the offset of the first band containing ``minute``, or null if none matches."""
    offsets = [
        next(
            (str(offset) for first, last, offset in bands if first <= value <= last),
            "NULL",
        )
        for value in range(60)
    ]
    return get(expr(f"array({', '.join(offsets)})"), as_column(minute))


def _minutes_into_day(timestamp: ColumnOrName, bands: Bands) -> Column:
    return hour(timestamp) * 60 + band_offset(F.minute(timestamp), bands)


def slot_start(timestamp: ColumnOrName, bands: Bands = SLOT_BANDS) -> Column:
    """Return the slot as a timestamp. 23:51 rolls over to midnight of the next day."""
    return add_minutes(truncate_to_day(timestamp), _minutes_into_day(timestamp, bands))


def slot_minute(timestamp: ColumnOrName, bands: Bands = SLOT_BANDS) -> Column:
    """Return the slot as minutes since midnight, a cheaper grouping key than its label."""
    return _minutes_into_day(timestamp, bands) % MINUTES_PER_DAY


def pickup_slot(timestamp: ColumnOrName, bands: Bands = SLOT_BANDS) -> Column:
    """Return the slot as an ``HH:mm`` label. It wraps at midnight, so 23:51 maps to ``00:00``."""
    return format_minute_of_day(slot_minute(timestamp, bands))
