"""A salted inner join that spreads hot keys across many tasks.

Adaptive query execution (AQE) splits join partitions based on input size. It misses keys with a
few thousand rows on both sides, whose input is small but whose output is millions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    sqrt,
)

from cabledger.workspace import broadcast_if_small, truncate_lineage

# Row count, across both sides, at which a key is hot. Other keys produce under 250,000 pairs.
HOT_KEY_ROW_THRESHOLD = 1_000

_SAMPLE_ONE_IN = 100
_ROWS_PER_SALT = 500
_SALT_COLUMNS = ("left_piece", "right_piece")

# Salt pairs are hash-partitioned, so it takes several per partition to balance the load.
_PAIRS_PER_PARTITION = 8


def compute_salt_counts(
    left_count: Column, right_count: Column, max_pairs: int
) -> list[Column]:
    """Return the number of salts for each side of a key, with at most ``max_pairs`` salt pairs.

    The number of pairs scales with the join output, the product of the two row counts. Each side is
    replicated once per salt of the other, so the larger side gets more salts.
    """
    one = lit(1)
    left_salts, right_salts = (
        greatest(ceil(n / _ROWS_PER_SALT), one) for n in (left_count, right_count)
    )
    scale_factor = least(
        sqrt(max_pairs / (left_salts.cast("double") * right_salts)), one
    )
    return [
        least(greatest(floor(num_salts * scale_factor), one), lit(max_pairs)).cast(
            "int"
        )
        for num_salts in (left_salts, right_salts)
    ]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """A table of ``count`` hot keys with their salt counts, ``left_pieces`` and ``right_pieces``."""

    table: DataFrame
    count: int
    keys: list[str]

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return df.join(
            broadcast_if_small(self.table, self.count), self.keys, "left_anti"
        )

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is hot, with the salt counts added."""
        return df.join(broadcast_if_small(self.table, self.count), self.keys)


def find_hot_keys(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> HotKeys | None:
    """Return the hot keys, with no limit on their number, or None if there are none.

    Detection uses a sample, which affects only how rows are partitioned, never the join result.
    """
    keys_df = left.selectExpr(*join_keys, "true AS is_left").union(
        right.selectExpr(*join_keys, "false")
    )
    estimated_counts = (
        count_if(expr(predicate)) * _SAMPLE_ONE_IN
        for predicate in ("is_left", "NOT is_left")
    )
    left_salts, right_salts = compute_salt_counts(
        *estimated_counts, _PAIRS_PER_PARTITION * _get_shuffle_partitions(left)
    )
    hot_keys_df = truncate_lineage(
        keys_df.sample(1 / _SAMPLE_ONE_IN, seed=0)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("seen"),
            left_salts.alias("left_pieces"),
            right_salts.alias("right_pieces"),
        )
        .filter(col("seen") * _SAMPLE_ONE_IN >= HOT_KEY_ROW_THRESHOLD)
        .drop("seen")
    )
    num_hot_keys = hot_keys_df.count()
    return HotKeys(hot_keys_df, num_hot_keys, list(join_keys)) if num_hot_keys else None


def _salt_hot_rows(
    df: DataFrame, hot_keys: HotKeys, side: str, other_side: str
) -> DataFrame:
    """Assign each hot row a random salt and replicate it for every salt of the other side."""
    salted_df = hot_keys.within(df).selectExpr(
        "*", f"int(rand(0) * {side}_pieces) AS {side}_piece"
    )
    # Materialize the random salts, since a retried task must send rows to the same partitions.
    replicated_df = truncate_lineage(salted_df).selectExpr(
        "*", f"explode(sequence(0, {other_side}_pieces - 1)) AS {other_side}_piece"
    )
    # Set the partition count explicitly, or AQE would coalesce these small partitions.
    return replicated_df.drop("left_pieces", "right_pieces").repartition(
        _get_shuffle_partitions(df), *hot_keys.keys, *_SALT_COLUMNS
    )


def split_skewed_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> list[tuple[DataFrame, DataFrame, list[str]]]:
    """Split a join into (left, right, join keys) tuples so that no task gets an entire hot key.

    The first join covers the non-hot keys and is left to Spark. The second, present only if there
    are hot keys, salts both sides so that each salt pair is joined independently. Every left row is
    still paired with every right row of the same key exactly once.
    """
    hot_keys = find_hot_keys(left, right, join_keys)
    if hot_keys is None:
        return [(left, right, list(join_keys))]
    return [
        (hot_keys.without(left), hot_keys.without(right), list(join_keys)),
        (
            _salt_hot_rows(left, hot_keys, "left", "right").hint("merge"),
            _salt_hot_rows(right, hot_keys, "right", "left"),
            [*join_keys, *_SALT_COLUMNS],
        ),
    ]


def skew_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left.join(right, join_keys)``, salting hot keys across many tasks."""
    join_specs = split_skewed_join(left, right, join_keys)
    joined_dfs = (
        left_df.join(right_df, on).drop(*_SALT_COLUMNS)
        for left_df, right_df, on in join_specs
    )
    return reduce(DataFrame.unionByName, joined_dfs)
