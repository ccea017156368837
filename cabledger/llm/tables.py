"""Readers for the corpus tables in a data directory.

=================  ==========================================================
``documents``      ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``         ``doc_id``, ``quality``, ``toxic``, for some documents
``benchmark``      ``item_id``, ``text``: test items to exclude from training
``conversations``  ``conv_id``, ``turn``, ``role``, ``text``: one row per turn
=================  ==========================================================
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, when

from cabledger.sources.files import resolve
from cabledger.sources.tables import table_path

_MIN_SPLIT_BYTES = 4 << 20
_LAST_SENTENCE_SPLIT_PATTERN = r"(?s)^(.*[.!?])\s+(\S.*)$"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents, repartitioning if the table is too small to split across all cores."""
    path = table_path(data_dir, "documents")
    documents = spark.read.parquet(path)
    file_system, hadoop_path = resolve(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        file_system.getContentSummary(hadoop_path).getLength()
        < num_cores * _MIN_SPLIT_BYTES
    ):
        return documents.repartition(num_cores)
    return documents


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "conversations"))


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items, split into ``question`` and ``answer``.

    If an item has several sentences, the last one is the answer. Otherwise the answer is empty.
    """
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    question, answer = (
        regexp_extract("text", _LAST_SENTENCE_SPLIT_PATTERN, group) for group in (1, 2)
    )
    return items.select(
        "item_id",
        when(question != "", question).otherwise(col("text")).alias("question"),
        answer.alias("answer"),
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
