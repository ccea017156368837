"""Discovery and validation of landing folders, which hold one vendor delivery per feed and month.

A delivery is named ``<feed>_<month>.csv``. It is either a CSV file or, for a month too large for
one file, a folder of part files that each start with a header. Other names are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_extract

from cabledger.feeds import TRIPS, Feed
from cabledger.functions import ColumnOrName
from cabledger.sources.files import get_entry_sizes

# Suffix after the feed name in a delivery's name. Limited to nine digits so it always fits an int.
MONTH_SUFFIX_PATTERN = r"_([0-9]{1,9})\.csv"

_MAX_REPORTED_ERRORS = 10


class Delivery(NamedTuple):
    path: str
    size_bytes: int


# One feed's deliveries, keyed by month.
Deliveries = Mapping[int, list[Delivery]]


class LandingError(Exception):
    """The landing folder doesn't contain exactly one delivery per feed for every month."""


def parse_file_month(file_name: ColumnOrName, feed: Feed) -> Column:
    """Extract the month from a file name, or null if the name doesn't match the feed's pattern."""
    return regexp_extract(
        file_name, rf"\A{feed.name}{MONTH_SUFFIX_PATTERN}\z", 1
    ).try_cast("int")


def find_deliveries(spark: SparkSession, folder: str, feed: Feed) -> Deliveries:
    """Find a feed's deliveries in ``folder``, treating zero-byte ones as not yet delivered."""
    pattern = re.compile(feed.name + MONTH_SUFFIX_PATTERN)
    deliveries = defaultdict(list)
    for name, size_bytes in get_entry_sizes(spark, folder, pattern).items():
        if size_bytes:
            month = int(pattern.fullmatch(name).group(1))
            deliveries[month].append(Delivery(f"{folder}/{name}", size_bytes))
    return dict(deliveries)


def get_pending_months(
    deliveries: Mapping[Feed, Deliveries],
    completed_months: Collection[int] = frozenset(),
) -> list[int]:
    """Return the months not yet completed, from the lowest to the highest trip delivery month.

    Raises ``LandingError``, naming the invalid months, unless each pending month has exactly one
    delivery per feed.
    """
    trip_months = deliveries[TRIPS]
    month_range = (
        range(min(trip_months), max(trip_months) + 1) if trip_months else range(0)
    )
    errors = (
        f"month {month} has {len(feed_deliveries.get(month, ())) or 'no'} {feed.name} files"
        for month in month_range
        if month not in completed_months
        for feed, feed_deliveries in deliveries.items()
        if len(feed_deliveries.get(month, ())) != 1
    )
    if reported_errors := list(islice(errors, _MAX_REPORTED_ERRORS)):
        raise LandingError("; ".join(reported_errors))
    return [month for month in month_range if month not in completed_months]
