"""Compute a checksum of each group's members, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabledger.llm.batches import ship_package_to_workers

EMPTY_GROUP_SHA256 = hashlib.sha256().hexdigest()

_GROUPS_PER_BATCH = 10_000


def _rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in columns))


def _concat_group_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each group's consecutive members within a batch into one comma-separated chunk."""
    for batch in batches:
        chunks = []
        for group, rows in groupby(_rows(batch, "group", "member"), itemgetter(0)):
            members = [member for _, member in rows]
            chunks.append(
                {
                    "group": group,
                    "first": members[0],
                    "run": ",".join(map(str, members)),
                }
            )
        yield pa.RecordBatch.from_pylist(chunks)


def _hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def generate_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in _rows(batch, "group", "run"))
        for group, chunks in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(chunks)[1].encode())
            for _, chunk in chunks:
                digest.update(f",{chunk}".encode())
            yield {"group": group, "sha256": digest.hexdigest()}

    digests = generate_digests()
    while output_rows := list(islice(digests, _GROUPS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(output_rows)


def hash_group_members(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Return each binary group key with the ``sha256`` of its member ids.

    Ids are sorted in ascending order, formatted as decimals and joined by commas. Rows with a null
    in either column are ignored, and duplicate ids are kept. Large groups are sorted and serialised
    across multiple tasks. SHA-256 cannot be parallelised, so the resulting chunks are streamed
    through a single hash without holding the whole group in memory.
    """
    ship_package_to_workers(df.sparkSession)
    members = df.select(
        col(group_col).alias("group"), col(member_col).cast("long").alias("member")
    )
    range_partitioned = members.dropna().repartitionByRange("group", "member")
    chunks = range_partitioned.sortWithinPartitions("group", "member").mapInArrow(
        _concat_group_members, "group binary, first long, run string"
    )
    sorted_chunks = chunks.repartition("group").sortWithinPartitions("group", "first")
    return sorted_chunks.mapInArrow(_hash_groups, "group binary, sha256 string").toDF(
        group_col, "sha256"
    )
