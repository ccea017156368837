"""Mix the sources of a corpus to target weights using capped water-filling.

A word budget is allocated to sources in proportion to their weights. A source whose allocation
would exceed ``max_epochs`` epochs is capped, and the excess is redistributed to the others by
weight until no allocation exceeds its cap.

A source with a target of 2.4 epochs contributes every document twice, and a sample of them a third
time. Documents are sampled in ascending order of a seeded hash key, for as long as that brings the
word count closer to the target. Unlike Bernoulli sampling, this is off by at most half a document.

There may be millions of sources, and they may be heavily skewed. No table is collected to the
driver, the documents of a large source are never shuffled by source, and no task sorts more than
about the square root of their count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from cabledger.operators.lookup import join_lookup_table
from cabledger.operators.numbering import add_row_numbers
from cabledger.workspace import scratch_folder, store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_BUCKETS = 1 << 52


def _sampling_key(seed: int) -> Column:
    """Return a deterministic per-document sampling key in [0, 1)."""
    return (
        pmod(xxhash64(lit(seed), "doc_id", "text"), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    )


def _join_source_columns(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of ``sources`` to each document with a null-safe join on ``source``."""
    return join_lookup_table(df, sources, "source", uses="n_docs")


@dataclass(frozen=True)
class CorpusStats:
    """Document and source statistics, reusable across mix plans without rereading the texts.

    ``documents`` has ``doc_id``, ``source``, ``size`` and the sampling key ``lot``. ``sources`` has
    one row per ``source`` with its ``source_size`` and ``n_docs``.
    """

    documents: DataFrame
    sources: DataFrame
    seed: int


def compute_corpus_stats(docs: DataFrame, seed: int = 0) -> CorpusStats:
    """Count words per document and source in a single scan, splitting on ASCII whitespace.

    Null and empty texts have size 0, and long texts are not truncated. Null is treated as a regular
    source. Rows are not deduplicated. Columns other than ``doc_id``, ``source`` and ``text`` are
    ignored, and empty input yields no sources.
    """
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    documents = store(
        docs.select(
            "doc_id", "source", size.alias("size"), _sampling_key(seed).alias("lot")
        )
    )
    sources = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    return CorpusStats(documents, store(sources), seed)


def assign_round_robin_weights(
    stats: CorpusStats, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    ranked = add_row_numbers(
        stats.sources.select("source"), "rank", [asc_nulls_last("source")]
    )
    index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, weights))), index).alias("weight")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit of ``weight`` allocated to each source below its ``cap``.

    Each iteration caps the sources that exceed their limit and redistributes the remaining budget.
    The level never decreases, so capped sources stay capped, and the loop ends once no new source
    is capped.
    """
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * level > col("cap")
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("cap")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return level
        level = max(level, (budget - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _find_sampling_cutoffs(
    documents: DataFrame, targets: DataFrame, scratch_dir: str
) -> DataFrame:
    """Find the exclusive sampling key cutoff for each source with a ``remainder`` of words to sample.

    Word counts are aggregated into key-range buckets, and only the bucket in which the cumulative
    sum reaches the remainder is sorted.
    """
    sampling_params = targets.selectExpr(
        "source", "n_docs", "remainder", "ceil(sqrt(n_docs)) AS ranges"
    )
    bucketed_docs = (
        _join_source_columns(documents, sampling_params)
        .filter("remainder > 0")
        .withColumn("range", floor(col("lot") * col("ranges")))
    )

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("words")

    boundary_buckets = (
        bucketed_docs.groupBy("source", "remainder", "range")
        .agg(F.sum("size").alias("words"), count("*").alias("n_docs"))
        .withColumn("n_docs", F.sum("n_docs").over(Window.partitionBy("source")))
        .withColumn("wanted", col("remainder") - sum_preceding_words("range"))
        .filter("wanted > 0 AND wanted <= words")
        .selectExpr("source", "n_docs", "range AS border", "wanted")
    )
    return (
        _join_source_columns(
            bucketed_docs, store(boundary_buckets, f"{scratch_dir}/borders")
        )
        .filter("range = border")
        .groupBy(
            "source", "lot", "wanted", expr("(border + 1) / ranges").alias("range_end")
        )
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "loses", sum_preceding_words("lot") + col("words") / 2 > col("wanted")
        )
        .groupBy("source")
        .agg(expr("min(if(loses, lot, range_end)) AS losing_lot"))
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that determines how many times each document appears in the mix.

    ``sources`` has one row per ``source`` with ``n_docs``, ``source_size``, ``weight`` and
    ``target``. Its documents appear ``epochs`` times, plus once more if their sampling key is below
    the cutoff ``losing_lot``.
    """

    census: CorpusStats
    sources: DataFrame

    def _with_repeats(self, df: DataFrame) -> DataFrame:
        joined = _join_source_columns(df, self.sources)
        return joined.withColumn("repeats", expr("epochs + int(lot < losing_lot)"))

    def ledger(self) -> DataFrame:
        """Return each row's ``size``, source size and target, and words sampled (``taken``)."""
        return self._with_repeats(self.census.documents).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * repeats AS taken",
            "repeats",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one copy of a row per zero-based ``epoch`` that samples it.

        Other columns pass through, including nulls, but an existing ``epoch`` is overwritten. Rows
        whose source is missing from the corpus statistics are dropped.
        """
        wrapped = docs.select(
            struct("*").alias("row"), "source", _sampling_key(self.census.seed)
        )
        sampled = self._with_repeats(wrapped.toDF("row", "source", "lot")).filter(
            "repeats > 0"
        )
        repeated = sampled.selectExpr(
            "row", "explode(sequence(0, repeats - 1)) AS epoch"
        )
        row_with_epoch = col("row").withField("epoch", col("epoch"))
        return repeated.select(row_with_epoch.alias("row")).select("row.*")


def plan_mix(
    stats: CorpusStats,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
) -> MixPlan:
    """Allocate ``budget`` words (default: corpus size) by ``weights`` (``source``, ``weight``).

    Sources without a positive, finite weight are excluded, and multiple weights for a source are
    summed. If every source is capped, the mix may fall short of the budget. No document appears
    more than ``ceil(max_epochs)`` times. Rows with the same id and text share a sampling key and
    are sampled equally often.
    """
    valid_weights = weights.selectExpr(
        "source AS weighed", "double(weight) AS weight"
    ).filter("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy("weighed").agg(
        F.sum("weight").alias("weight")
    )
    sources_with_caps = stats.sources.join(
        source_weights, expr("source <=> weighed"), "left"
    ).withColumns(
        {
            "weight": expr("coalesce(weight, 0)"),
            "cap": col("source_size") * float(max_epochs),
        }
    )
    with scratch_folder(weights.sparkSession, "mix") as scratch_dir:
        sources = store(sources_with_caps, f"{scratch_dir}/sources")
        if budget is None:
            budget = sources.agg(F.sum("source_size")).first()[0] or 0
        words_per_weight = _solve_words_per_weight(sources, budget)
        targets = (
            sources.withColumn("target", least("cap", col("weight") * words_per_weight))
            .withColumn(
                "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
            )
            .withColumn("remainder", expr("target - epochs * source_size"))
        )
        cutoffs = _find_sampling_cutoffs(stats.documents, targets, scratch_dir).toDF(
            "drawn", "losing_lot"
        )
        source_plans = targets.join(cutoffs, expr("source <=> drawn"), "left").fillna(
            0.0, "losing_lot"
        )
        columns = (
            "source",
            "n_docs",
            "source_size",
            "weight",
            "target",
            "epochs",
            "losing_lot",
        )
        return MixPlan(stats, store(source_plans.select(*columns)))
