"""Exact-size sampling that is independent of input order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from cabledger.operators.copies import replicate_rows
from cabledger.operators.quantiles import add_running_totals
from cabledger.workspace import truncate_lineage, scratch_folder, store

_BUCKET_BITS = 16
# Oversampling margin: standard deviations by which a stratum's expected candidates exceed its quota.
_SPARE_DEVIATIONS = 5


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / ``one_in``) rows from each stratum of n rows, adding a sampling ``weight``."""
    counted = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return stratified_sample_from_counts(counted, "_copies", strata, one_in, seed)


def stratified_sample_from_counts(
    counted: DataFrame,
    count_col: str,
    strata: Sequence[str],
    one_in: int,
    seed: int = 0,
) -> DataFrame:
    """Like ``stratified_sample``, for distinct rows with their occurrence count in ``count_col``.

    Each occurrence is hashed, and the lowest hashes are selected. A stratum's size determines a hash
    threshold, and only candidates below it are materialized. If there are too few, sampling is
    retried with a wider margin, which doesn't change the final selection. Candidates are counted
    per hash bucket, so each bucket is ranked independently. ``strata`` must not contain nulls.
    """
    data_cols = [name for name in counted.columns if name != count_col]
    bucket_keys = [*strata, "_band"]
    hashed_df = (
        replicate_rows(counted, count_col, number="_number")
        .withColumn("_ticket", xxhash64(lit(seed), *data_cols, "_number"))
        .withColumn("_band", shiftrightunsigned("_ticket", 64 - _BUCKET_BITS))
    )
    stratum_sizes = counted.groupBy(*strata).agg(F.sum(count_col).alias("_size"))
    quota = expr(f"(_size + {one_in - 1}) div {one_in}")
    with scratch_folder(counted.sparkSession, "sample") as scratch_dir:
        quotas = store(
            stratum_sizes.withColumn("_quota", quota), f"{scratch_dir}/quotas"
        )
        target_size = quotas.agg(F.sum("_quota")).first()[0] or 0
        margin = _SPARE_DEVIATIONS
        while True:
            fraction_expr = f"(_quota + {margin} * sqrt(_quota) + {2 * margin}) / _size"
            oversampled_df = hashed_df.join(quotas, list(strata)).filter(
                f"_band < {fraction_expr} * {2**_BUCKET_BITS}"
            )
            candidates = store(oversampled_df, f"{scratch_dir}/candidates-{margin}")
            bucket_counts = candidates.groupBy(*bucket_keys).agg(
                count("*").alias("_in_band")
            )
            bucket_offsets = add_running_totals(
                bucket_counts, strata, "_band", "_in_band"
            ).selectExpr(*bucket_keys, "through - _in_band AS _before")
            rank_in_bucket = row_number().over(
                Window.partitionBy(*bucket_keys).orderBy("_ticket", *data_cols)
            )
            sample_df = truncate_lineage(
                candidates.join(bucket_offsets, bucket_keys)
                .withColumn("_place", rank_in_bucket)
                .filter("_before + _place <= _quota")
                .select(*data_cols, expr("_size / _quota AS weight"))
            )
            if sample_df.count() == target_size:
                return sample_df
            margin = 2 * margin + 1
