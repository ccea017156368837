"""Skew-aware joins against lookup tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from cabledger import workspace
from cabledger.operators.skew import HOT_KEY_ROW_THRESHOLD


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, join_key: str, uses: str
) -> DataFrame:
    """Null-safe left join ``df`` to a materialized ``lookup_df`` with one row per ``join_key``.

    ``uses`` names the lookup column holding each key's row count in ``df``. It only affects the
    join strategy and is dropped from the result. A small lookup table is broadcast whole. For a
    larger one, only hot keys are broadcast: those with more than 1 / ``MAX_BROADCAST_ROWS`` of all
    rows, so there are at most ``MAX_BROADCAST_ROWS`` of them. Their rows skip the shuffle, so no
    shuffled key has a large share of the rows. In that case ``df`` is scanned twice, once for hot
    keys and once for the rest.
    """
    num_keys, total_rows = lookup_df.agg(count("*"), F.sum(uses)).first()
    lookup_df = lookup_df.withColumnRenamed(join_key, "_key")
    condition = col(join_key).eqNullSafe(col("_key"))
    if num_keys <= workspace.MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df.drop(uses)), condition, "left").drop("_key")
    hot_key_threshold = max(
        (total_rows or 0) // workspace.MAX_BROADCAST_ROWS, HOT_KEY_ROW_THRESHOLD
    )
    hot_lookup_df = broadcast(
        lookup_df.filter(col(uses) > hot_key_threshold).drop(uses)
    )
    non_hot_df = df.join(hot_lookup_df, condition, "left_anti").join(
        lookup_df.drop(uses), condition, "left"
    )
    return df.join(hot_lookup_df, condition).unionByName(non_hot_df).drop("_key")
