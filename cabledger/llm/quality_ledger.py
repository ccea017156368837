"""Evaluate quality rules once and store the results in a ledger for policies and ablations.

The ledger holds each document's metrics and a bitmask of the rules it fails. A policy is a set of
enforced rules, also represented as a bitmask. Applying another policy or measuring a rule's impact
takes only bitwise operations on the ledger and never rereads the texts.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    when,
)

from cabledger.llm.batches import with_text_columns
from cabledger.llm.words import (
    TokenizedTexts,
    window_coverage_mask,
    hash_spans,
    hash_windows,
    is_whitespace,
    duplicate_mask,
    pair_up,
    split_words,
    segment_sum,
)
from cabledger.workspace import store

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_letters",
    "n_lettered_words",
    "n_repeat_words",
    "n_echo_words",
    "n_lines",
    "n_dup_lines",
    "dup_line_words",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Failure condition for each rule. A rule's position determines its bit, so append new rules last.
RULES = {
    "too_short": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_lettered_words": "100 * n_lettered_words < 80 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_words > 20 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "stuttering": "100 * n_echo_words > 30 * n_words",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of enforced rules. Bump the version whenever the set changes."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self, failures_col: str = "failures") -> Column:
        return col(failures_col).bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("1", ("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy("2", tuple(RULES))


def _compute_character_metrics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    data = words.data

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.offsets[:-1], dtype=np.int64)

    # Count each non-ASCII character as one lowercase letter, using its UTF-8 lead byte.
    is_letter = ((data | 32) - np.uint8(ord("a")) < 26) | (data >= 0xC0)
    return {
        "word_chars": count_per_text(~is_whitespace(data) & (data >> 6 != 2)),
        "n_symbols": count_per_text(
            reduce(operator.or_, (data == symbol for symbol in SYMBOLS))
        ),
        "n_capitals": count_per_text(data - np.uint8(ord("A")) < 26),
        "n_letters": count_per_text(is_letter),
        "n_lettered_words": segment_sum(
            np.logical_or.reduceat(is_letter, words.starts), words.first
        ),
    }


def _compute_line_metrics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    first_words, end_words = (
        np.searchsorted(words.starts, offsets) for offsets in (starts, ends)
    )
    starts, ends, first_words, end_words = (
        column[end_words > first_words]
        for column in (starts, ends, first_words, end_words)
    )
    first_lines = np.searchsorted(first_words, words.first)
    line_keys = pair_up(
        hash_spans(words.data, starts, ends), words.owner[first_words].astype(np.uint64)
    )
    is_duplicate = np.ones(len(line_keys), bool)
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    content_starts = words.starts[first_words]
    content_ends = words.ends[end_words - 1]
    is_bullet = np.isin(words.data[content_starts], list(b"-*+")) & (
        words.ends[first_words] == content_starts + 1
    )
    trailing_dots = (
        words.data.take(content_ends - offset, mode="wrap") == ord(".")
        for offset in (1, 2, 3)
    )
    return {
        "n_lines": np.diff(first_lines),
        "n_dup_lines": segment_sum(is_duplicate, first_lines),
        "dup_line_words": segment_sum(
            is_duplicate * (end_words - first_words), first_lines
        ),
        "n_bullet_lines": segment_sum(is_bullet, first_lines),
        "n_ellipsis_lines": segment_sum(
            reduce(operator.and_, trailing_dots), first_lines
        ),
    }


def _compute_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    is_repeated_window = words.room >= REPEAT_WINDOW
    window_keys = pair_up(
        hash_windows(words.hashes, REPEAT_WINDOW), words.owner.astype(np.uint64)
    )
    is_repeated_window[is_repeated_window] = duplicate_mask(
        window_keys[is_repeated_window]
    )
    equals_next_word = (words.hashes == np.roll(words.hashes, -1)) & (words.room > 1)
    metrics = {
        "n_words": words.counts,
        "n_echo_words": segment_sum(equals_next_word, words.first),
        "n_repeat_words": segment_sum(
            window_coverage_mask(is_repeated_window, REPEAT_WINDOW), words.first
        ),
        **_compute_character_metrics(words),
        **_compute_line_metrics(words),
    }
    return [metrics[name] for name in METRIC_COLUMNS]


def write_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return the ledger of ``doc_id``, ``METRIC_COLUMNS`` and the ``failures`` bitmask.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines end at
    line feeds and count only if they contain a word; a duplicate exactly matches an earlier line.
    ``n_repeat_words`` counts words in an 8-gram that occurs at least twice in the text, and
    ``n_echo_words`` counts words equal to the previous word.

    A null or empty text has all-zero metrics and fails only ``too_short``; long texts are not
    truncated. A value exactly at a rule's threshold passes. Every row gets an entry, including
    duplicates and null ids, and empty input gives an empty ledger. Other columns are ignored.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics = with_text_columns(docs.select("doc_id", "text"), schema, _compute_metrics)
    failure_bits = (
        expr(condition).cast("long") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    failures = sum(failure_bits, lit(0))
    return store(
        metrics.select("doc_id", *METRIC_COLUMNS, failures.alias("failures")), path
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, rejection ``reasons`` and ``policy_version`` to each document."""
    reasons = (
        when(col("failures").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "reasons": array_compact(array(lit(None).cast("string"), *reasons)),
            "policy_version": lit(policy.version),
        }
    )


def ablate_rules(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Report what each ``rule`` of a policy rejects and what would be kept without it.

    ``failing`` counts the documents that fail the rule. ``only_reason`` counts those that fail no
    other rule, and ``words_regained`` is their word count. ``always_with`` is the bitmask of other
    rules that every failing document also fails, so a non-zero value marks the rule as redundant.
    ``ever_with`` is the bitmask of those that any of them fails. An empty ledger gives no rows.
    """
    counts_by_mask = ledger.groupBy(
        col("failures").bitwiseAND(policy.mask).alias("bits")
    ).agg(count("*").alias("docs"), F.sum("n_words").alias("words"))
    rule_bits = create_map(
        *(lit(item) for name in policy.rules for item in (name, RULE_BITS[name]))
    )
    per_rule = counts_by_mask.select("*", explode(rule_bits).alias("rule", "bit"))
    return per_rule.groupBy("rule").agg(
        expr("sum(if(bits & bit != 0, docs, 0)) AS failing"),
        expr("sum(if(bits = bit, docs, 0)) AS only_reason"),
        expr("sum(if(bits = bit, words, 0)) AS words_regained"),
        expr("sum(if(bits & ~bit = 0, docs, 0)) AS kept_without"),
        expr(
            "coalesce(bit_and(if(bits & bit != 0, bits ^ bit, NULL)), 0) AS always_with"
        ),
        expr("coalesce(bit_or(if(bits & bit != 0, bits ^ bit, NULL)), 0) AS ever_with"),
    )
