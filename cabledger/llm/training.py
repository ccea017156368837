"""Holdout splitting and balanced sampling of classifier training data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    crc32,
    create_map,
    lit,
    pmod,
    struct,
    xxhash64,
)

FOLDS = 5
_HASH_BUCKETS = 1 << 52


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation."""
    return crc32(col(id_col).cast("string")) % FOLDS == 0


def _lookup_by_label(values_by_label: Mapping) -> Column:
    lookup = create_map(*(lit(x) for entry in values_by_label.items() for x in entry))
    return lookup[col("label")]


def sample_balanced(df: DataFrame, max_rows: int) -> tuple[DataFrame, dict]:
    """Return a balanced sample of at most ``max_rows`` labeled rows and per-label sampling rates.

    Every label gets the same quota, so rare labels are represented. The rows with the lowest
    ``doc_id`` hashes are selected, which makes the sample deterministic. Rows are deduplicated by
    label and id (including null ids), keeping the minimum row. The added ``turn`` column is a
    row's approximate rank within its label. Only candidate hashes, slightly more than
    ``max_rows``, are collected to the driver, and only selected rows are shuffled in full.
    """
    sample_key = (
        pmod(xxhash64(lit("draw"), "doc_id"), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    )
    df = df.filter(col("label").isNotNull())
    label_counts = dict(
        df.groupBy("label")
        .agg(count_distinct(sample_key))
        .limit(max_rows + 1)
        .collect()
    )
    if len(label_counts) > max_rows:
        raise ValueError(f"There are more labels than the {max_rows} rows to be drawn.")
    if not label_counts:
        return df.withColumn("turn", sample_key), {}
    quota = max_rows // len(label_counts)
    approx_rank = sample_key * _lookup_by_label(label_counts)
    candidates_df = (
        df.filter(approx_rank < 1.1 * quota + 20).select("label", sample_key).distinct()
    )
    cutoffs = dict.fromkeys(label_counts, -1.0)
    sampled_counts = Counter()
    for label, key in sorted(candidates_df.collect()):
        if sampled_counts[label] < quota:
            cutoffs[label] = key
            sampled_counts[label] += 1
    grouped = df.filter(sample_key <= _lookup_by_label(cutoffs)).groupBy(
        "label", "doc_id"
    )
    deduped_df = grouped.agg(F.min(struct(*df.columns)).alias("row")).select("row.*")
    return deduped_df.withColumn("turn", approx_rank), {
        label: sampled_counts[label] / label_counts[label] for label in sampled_counts
    }
