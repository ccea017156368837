"""Drop documents by id, using a bitmap prefilter to avoid shuffling most of the retained text.

An id list that is too large to broadcast is hashed into a bounded-size bitmap (a single-hash Bloom
filter). A document whose bit is unset is not in the list and skips the shuffle. Only the remaining
candidates go through an exact anti join. False positives are shuffled unnecessarily, and their rate
rises as the bitmap fills: at most 1 in 16 for up to 16 million ids, and 50% at 190 million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bitmap_construct_agg,
    broadcast,
    col,
    floor,
    lit,
    pmod,
    xxhash64,
)

from cabledger import workspace
from cabledger.llm.batches import ship_package_to_workers

MAX_SIEVE_BYTES = 32 << 20

_BYTES_PER_ID = 2
# Size of the bitmap returned by Spark's bitmap_construct_agg.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES


def _might_contain_id(ids: DataFrame, size: int) -> Column:
    """Test ``doc_id`` against a ``size``-byte bitmap of ``ids``. False positives are possible."""
    ship_package_to_workers(ids.sparkSession)
    bitmap = np.zeros((-(-size // _PAGE_BYTES), _PAGE_BYTES), np.uint8)
    bit_index = pmod(xxhash64("doc_id"), lit(8 * bitmap.size))
    pages = ids.groupBy(floor(bit_index / _PAGE_BITS)).agg(
        bitmap_construct_agg(bit_index % _PAGE_BITS)
    )
    for page, bits in pages.collect():
        bitmap[page] = np.frombuffer(bits, np.uint8)
    broadcast_bitmap = ids.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def is_set(bit_indices: pa.Array) -> pa.Array:
        byte, bit = np.divmod(bit_indices.to_numpy(), 8)
        return pa.array((broadcast_bitmap.value[byte] >> bit & 1).astype(bool))

    return arrow_udf(is_set, "boolean")(bit_index)


def drop_by_ids(docs: DataFrame, ids: DataFrame, num_ids: int) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids``, a materialized table with ``num_ids`` rows.

    Matching is null-safe, and rows that share an id are kept or dropped together. Other columns pass
    through regardless of name. A small id list is broadcast; for a large one ``docs`` is read twice.
    """
    ids = ids.select(col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"))
    join_condition = docs["doc_id"].eqNullSafe(ids["doc_id"])
    if num_ids <= workspace.MAX_BROADCAST_ROWS:
        return docs.join(broadcast(ids), join_condition, "left_anti")
    is_candidate = _might_contain_id(ids, min(num_ids * _BYTES_PER_ID, MAX_SIEVE_BYTES))
    return docs.filter(~is_candidate).union(
        docs.filter(is_candidate).join(ids, join_condition, "left_anti")
    )
