"""Small test corpora. All texts are synthetic, including the malformed and toxic ones."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka ro mi tu sel van dor pi nu lea bro fen qui zo ha wen".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "  two  spaces \n\n and a tail  ",
    "It's they'll WE'VE 'd don't, won't. Stop!!! 3.14,15",
    "no break    em \u3000 wide\u0085 next\x1c sep\x00 nul",
    "İstanbul ΟΔΟΣ Straße école \u0301mark ﬁne",
    "日本語のテキスト、そして 😀👍🏽 emoji",
    "<|endoftext|>a <|endoftext|>  <|startoftext|> <|ENDOFTEXT|> <|endoftext| </w> a</w>",
    "a" * 5_001 + " " + "!" * 777 + " " * 300 + "ab" * 2_000,
]


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate random pseudo-words, varied enough to avoid accidental n-gram repeats."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    ids, texts = zip(*rows)
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts))


def make_empty_corpus(spark: SparkSession) -> DataFrame:
    return corpus(spark, ["x"]).filter("doc_id < 0")


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add the named columns with the literal value "mine", plus a null ``note`` column."""
    extra_columns = {name: lit("mine") for name in column_names}
    return docs.withColumns({**extra_columns, "note": lit(None).cast("string")})


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return [
        row[column] for row in df.select("doc_id", column).orderBy("doc_id").collect()
    ]
