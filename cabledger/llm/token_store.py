"""Store a tokenized corpus in ORC files for sequential reads or lookups by document id.

::

    <path>/tokens/part-00000...   doc_id, shard, offset, n_tokens, ids; globally sorted by doc_id
    <path>/shards/                shard, first_doc_id, last_doc_id, n_docs, n_tokens, start

ORC compresses the token ids with integer run-length encoding. Stripes can be read in parallel, and
document lookups skip stripes and row groups using min/max statistics and Bloom filters.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    spark_partition_id,
)
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from cabledger.llm.batches import (
    ROW_BYTES,
    iter_text_chunks,
    ship_package_to_workers,
    sanitize_text,
)
from cabledger.llm.vocabulary import (
    PieceCache,
    append_end_id,
    to_list_array,
    load_tokenizer,
)
from cabledger.workspace import MAX_BROADCAST_ROWS

TOKEN_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_PIECES_PER_CALL = 256
# Latin letters with an optional leading space, which a byte-level pre-tokenizer does not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _encode_batch(
    tokenizer: Tokenizer, fence: str, pieces: list[str]
) -> Iterator[bytes]:
    """Yield the packed token ids of each piece, batching pieces to amortize per-call overhead.

    Pieces are joined with the separator ``fence``. If the separator is not preserved as a single
    token, fall back to one call per piece.
    """

    def encode(text: str) -> array:
        return array(
            "i", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    sep_id = encode(fence)[0] if len(encode(fence)) == 1 else -1
    for start in range(0, len(pieces), _PIECES_PER_CALL):
        batch = pieces[start : start + _PIECES_PER_CALL]
        ids = encode(fence.join(batch))
        sep_offsets = (4 * np.flatnonzero(np.asarray(ids) == sep_id)).tolist()
        if len(sep_offsets) == len(batch) - 1:
            packed = ids.tobytes()
            yield from [
                packed[a + 4 : b]
                for a, b in zip([-4, *sep_offsets], [*sep_offsets, len(packed)])
            ]
        else:
            yield from (encode(piece).tobytes() for piece in batch)


def _without_pre_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Return a tokenizer that skips word splitting, for input that is already a single word.

    Return ``None`` if the simplified tokenizer could produce different tokens.
    """
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(tokenizer.pre_tokenizer, ByteLevel)
        or not isinstance(model, BPE)
        or any(
            (
                model.end_of_word_suffix,
                model.continuing_subword_prefix,
                model.ignore_merges,
            )
        )
        or any(_PLAIN_WORD.fullmatch(token.content) for token in added_tokens)
    ):
        return None
    word_tokenizer = Tokenizer(model)
    word_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return word_tokenizer


class LibraryEncoder:
    """Encodes texts with the tokenizers library, caching the result for each distinct piece."""

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        separators = (
            t.content
            for t in added_tokens
            if not (t.lstrip or t.rstrip or t.single_word)
        )
        word_tokenizer = _without_pre_tokenizer(tokenizer)
        self._encode_any = partial(_encode_batch, tokenizer, next(separators, ""))
        self._encode_words = (
            partial(_encode_batch, word_tokenizer, "\0")
            if word_tokenizer
            else self._encode_any
        )
        self._memo = PieceCache(self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        word_matches = list(map(_PLAIN_WORD.fullmatch, pieces))
        word_ids = self._encode_words(list(compress(pieces, word_matches)))
        other_ids = self._encode_any(
            [piece for piece, match in zip(pieces, word_matches) if not match]
        )
        return [next(word_ids if match else other_ids) for match in word_matches]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._memo(texts)


def _count_shards(docs: DataFrame, shard_bytes: int) -> int:
    """Return the shard count for ``shard_bytes`` of text each, rounded up to use all cores."""
    spark = docs.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
    return min(
        math.ceil(total_bytes / shard_bytes / parallelism) * parallelism,
        MAX_BROADCAST_ROWS,
    )


def _sort_and_encode(
    docs: DataFrame, tokenizer_path: str, end_id: int, num_shards: int
) -> DataFrame:
    """Range-partition and sort before encoding, since text is cheaper to shuffle than token ids."""
    spark = docs.sparkSession
    ship_package_to_workers(spark)
    encoder_bc = spark.sparkContext.broadcast(
        LibraryEncoder(load_tokenizer(tokenizer_path))
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has a single core, so the tokenizer's thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        token_offset = 0
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"]):
                ids, offsets = append_end_id(*encoder_bc.value(texts), end_id)
                chunk = batch.slice(row_offset, len(texts))
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shard": chunk["shard"],
                        "offset": token_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_list_array(ids, offsets),
                    }
                )
                row_offset += len(texts)
                token_offset += len(ids)

    return (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(num_shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(
            "doc_id", sanitize_text().alias("text"), spark_partition_id().alias("shard")
        )
        .mapInArrow(encode_shard, TOKEN_SCHEMA)
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
    shard_bytes: int = 64 << 20,
) -> None:
    """Encode every text, append ``end_id``, and write a new store in ascending ``doc_id`` order.

    Null and empty texts produce only ``end_id``, and long texts are not truncated. Null ids sort
    first. Rows with duplicate ids are all kept, ordered by text. Other columns are ignored, and
    empty input produces an empty store. The write fails if the store already exists.

    Shards have roughly equal row counts and average at most ``shard_bytes`` of text. Readers
    broadcast the shard index, so the shard count is capped at ``MAX_BROADCAST_ROWS``, beyond which
    shards get larger. The index is written last, so a partially written store cannot be read.
    """
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded_df = _sort_and_encode(
        docs, tokenizer_path, end_id, _count_shards(docs, shard_bytes)
    )
    encoded_df.write.options(**orc_options).orc(f"{path}/tokens")
    shard_index_df = (
        _read_tokens(docs.sparkSession, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_index_df.withColumn("start", start_offset).write.orc(f"{path}/shards")


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKEN_SCHEMA).orc(f"{path}/tokens")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids``, optionally filtered to ``doc_ids``.

    ``start`` is the document's global token offset. The shard index is broadcast for the join.
    """
    tokens_df = _read_tokens(spark, path)
    if doc_ids is not None:
        tokens_df = tokens_df.filter(col("doc_id").isin(list(doc_ids)))
    shard_index_df = spark.read.schema("shard int, start long").orc(f"{path}/shards")
    return tokens_df.join(broadcast(shard_index_df), "shard").select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )
