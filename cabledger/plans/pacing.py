"""Group months into processing batches.

Small months are batched together to reduce the number of Spark jobs. Large ones run alone:
every join task writes one file per month it holds, so this keeps the files few and large. It also
needs shuffle space for only one month, and a failure loses only that month's work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

# Both limits correspond to roughly the same data volume, across both feeds.
MAX_ROWS_PER_BATCH = 200_000_000
MAX_CSV_BYTES_PER_BATCH = 32 * 2**30


def batch_months(
    size_by_month: Mapping[int, int], max_size: int, max_months: int | None = None
) -> Iterator[list[int]]:
    """Yield ascending batches of months. Only a single-month batch may exceed ``max_size``."""
    batch: list[int] = []
    batch_size = 0
    for month in sorted(size_by_month):
        if batch and (
            batch_size + size_by_month[month] > max_size
            or len(batch) >= (max_months or math.inf)
        ):
            yield batch
            batch, batch_size = [], 0
        batch.append(month)
        batch_size += size_by_month[month]
    if batch:
        yield batch
