"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

Each stage takes a session, the output of the previous stage, and the data directory containing
the labels and the benchmark. All stages but the last preserve their input columns. Null text is
treated as empty, long texts are not truncated, and empty input produces empty output.

Columns other than ``doc_id`` and ``text`` may be nullable and have any name, including one that
an operator uses internally, such as ``score`` or ``fingerprint``. The first four stages pass these
columns through unchanged, and the last stage drops them.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cabledger.llm.bpe_automaton import encode
from cabledger.llm.decontamination import drop_contaminated
from cabledger.llm.queries import WORD_TOKENIZER, toxicity_model
from cabledger.llm.simhash import drop_near_duplicates
from cabledger.llm.substring_dedup import remove_repeated_passages
from cabledger.llm.tables import load_benchmark, load_documents, resolve_tokenizer_path
from cabledger.llm.toxicity import drop_toxic
from cabledger.workspace import store, stored_briefly


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scoring 0.5 or more under the toxicity model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of 35 or more words and update ``n_chars``.

    Documents that lose all their words are dropped, including duplicate rows. Documents that
    lose none pass through unchanged, except that null text becomes an empty string.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    deduped_df = remove_repeated_passages(nested_df, window=35)
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, text_length).otherwise(
            columns["n_chars"]
        )
    return retained_df.select(*(column.alias(name) for name, column in columns.items()))


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item, and all rows with their IDs."""
    return drop_contaminated(docs, load_benchmark(spark, sf_dir))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``ids`` and the ``decoded`` text."""
    encoded_df = encode(docs, resolve_tokenizer_path(WORD_TOKENIZER), decoded=True)
    return encoded_df.select("doc_id", "n_tokens", "ids", "decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_items),
    ("bpe_encoding_and_decoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared directory.

    A stage's table is deleted as soon as the next is written, so at most two exist at a time.
    """
    docs = load_documents(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with ExitStack() as temp_tables:
        for _, stage in cleaning_stages:
            with temp_tables.pop_all():
                docs = temp_tables.enter_context(
                    stored_briefly(stage(spark, docs, sf_dir))
                )
        return store(last_stage(spark, docs, sf_dir))
