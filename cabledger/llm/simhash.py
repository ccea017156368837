"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most r bits must match on at least one of any r + 1 disjoint bit
sets (bands). Distinct fingerprints are therefore sharded by the value of each band, and oversized
shards are split again on the bits that still vary within them. Sharding never misses a match.

Each shard becomes a BK-tree, whose children are keyed by their Hamming distance to the parent. By
the triangle inequality, a query only has to follow edges within r of its own distance. A tree is
queried only by its own members, so it is built and searched locally in its shard's partition. The
trees together hold every fingerprint, and are never collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    collect_set,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
)

from cabledger.llm.batches import ship_package_to_workers, with_text_columns
from cabledger.llm.sieve import drop_by_ids
from cabledger.llm.words import is_whitespace, sizes_to_offsets, split_words
from cabledger.llm.xxh64 import xxh64_spans
from cabledger.operators.graph import connected_components
from cabledger.workspace import (
    broadcast_if_small,
    scratch_folder,
    store,
    store_and_count,
)

SEED = 42
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_NODES_PER_BATCH = 8192
# Edge key = subtree id * _EDGES + distance. The stride keeps a radius search within one subtree.
_EDGES = 256


def _compute_majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Return the bitwise strict majority of each segment of ``hashes``, given offsets ``first``.

    Counts eight bits at once, one per byte of the sum, in chunks small enough to avoid overflow.
    """
    non_empty = np.flatnonzero(np.diff(first))
    chunk_starts = np.union1d(first[non_empty], np.arange(0, len(hashes), 255))
    first_chunks = np.searchsorted(chunk_starts, first[non_empty])
    majority_bits = np.zeros(len(first) - 1, np.uint64)
    for bit in range(8):
        bit_counts = (
            np.add.reduceat((hashes >> bit) & _BYTE_LSB_MASK, chunk_starts)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        is_majority = (
            2 * np.add.reduceat(bit_counts, first_chunks, dtype=np.int64)
            > np.diff(first)[non_empty, None]
        )
        majority_bits[non_empty] |= is_majority.ravel().view(np.uint64) << bit
    return majority_bits.view(np.int64)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    # Normalize to one space after each word, so that every shingle is a slice of the same buffer.
    is_space = is_whitespace(words.data)
    keep_mask = ~is_space
    keep_mask[words.ends] = True
    normalized = np.where(is_space, np.uint8(32), words.data)[keep_mask]
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    shingle_sizes = np.minimum(words.counts, shingle_words)[words.owner]
    starts = np.flatnonzero(words.room >= shingle_sizes)
    hashes = xxh64_spans(
        normalized, offsets[starts], offsets[starts + shingle_sizes[starts]] - 1, SEED
    )
    return [_compute_majority_bits(hashes, np.searchsorted(starts, words.first))]


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column holding each text's 64-bit SimHash as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, so ties
    give 0. Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return with_text_columns(
        docs, "fingerprint long", partial(_compute_fingerprints, shingle_words)
    )


def find_near_pairs(
    nodes: np.ndarray, tree_ids: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    """Yield pairs of ``nodes`` within ``radius`` bits in the same tree. ``tree_ids`` ascend from 0.

    All BK-trees are built and searched together, level by level. The first node of a subtree is its
    root, and the others are assigned to children by distance. Every node is also a probe, which
    searches for earlier nodes and descends only into children within the radius.
    """
    members = probes = np.arange(len(nodes))
    subtrees = probe_subtrees = tree_ids
    while len(probes):
        is_root = np.diff(subtrees, prepend=-1) != 0
        roots = members[is_root]
        members = members[~is_root]
        subtrees = subtrees[~is_root]
        edges = subtrees * _EDGES + np.bitwise_count(
            nodes[members] ^ nodes[roots[subtrees]]
        )
        order = np.argsort(edges, kind="stable")
        members, (children, subtrees) = members[order], np.unique(
            edges[order], return_inverse=True
        )

        is_after_root = roots[probe_subtrees] < probes
        probes = probes[is_after_root]
        probe_subtrees = probe_subtrees[is_after_root]
        probe_nodes = nodes[probes]
        root_nodes = nodes[roots[probe_subtrees]]
        distances = np.bitwise_count(probe_nodes ^ root_nodes)
        yield from zip(
            probe_nodes[distances <= radius].tolist(),
            root_nodes[distances <= radius].tolist(),
        )
        probe_edges = probe_subtrees * _EDGES + distances
        first_child = np.searchsorted(children, probe_edges - radius)
        counts = np.searchsorted(children, probe_edges + radius, "right") - first_child
        probes = np.repeat(probes, counts)
        probe_subtrees = np.repeat(
            first_child - sizes_to_offsets(counts)[:-1], counts
        ) + np.arange(len(probes))


def _spanning_forest_edges(
    pairs: Iterator[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    """Yield one edge per union-find merge, so that dense clusters produce few edges."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for pair in pairs:
        low, high = sorted(map(find_root, pair))
        if low != high:
            parents[high] = low
            yield low, high


def _find_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges (``a``, ``b``) connecting each shard's ``nodes`` within the radius."""
    for batch in batches:
        offsets = batch["nodes"].offsets.to_numpy()[:-1]
        starts = np.flatnonzero(
            np.diff(offsets // _NODES_PER_BATCH, prepend=-1)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            shards = batch["nodes"][start:end]
            nodes = shards.flatten().to_numpy().view(np.uint64)
            tree_ids = np.repeat(
                np.arange(len(shards)), pc.list_value_length(shards).to_numpy()
            )
            edges = list(
                _spanning_forest_edges(find_near_pairs(nodes, tree_ids, radius))
            )
            endpoints = np.array(edges, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _band_masks(varying_mask: Column, radius: int) -> Column:
    """Distribute the set bits of ``varying_mask`` round-robin across ``radius + 1`` band masks."""
    bits = array(*(expr(f"shiftleft(1L, {position})") for position in range(64)))
    varying_bits = F.filter(bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)

    def build_band_mask(band_index: int) -> Column:
        band_bits = F.filter(varying_bits, lambda _, i: i % (radius + 1) == band_index)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return array(*map(build_band_mask, range(radius + 1)))


def _split_shards_by_band(members: DataFrame) -> DataFrame:
    """Assign each member of a ``shard`` to one sub-shard for each of its ``bands``."""
    banded = members.select(
        "shard", "fingerprint", posexplode("bands").alias("number", "band")
    )
    return banded.selectExpr(
        "xxhash64(shard, number, fingerprint & band) AS shard", "fingerprint"
    )


def _build_shards(
    fingerprints: DataFrame, radius: int, max_size: int, scratch_dir: str
) -> DataFrame:
    """Return each ``shard`` of two to ``max_size`` distinct fingerprints, collected in ``nodes``."""
    initial_masks = (
        fingerprints.sparkSession.range(1)
        .select(_band_masks(lit(-1), radius))
        .first()[0]
    )
    bands = array(*(lit(mask).cast("long") for mask in initial_masks))
    members = _split_shards_by_band(
        fingerprints.withColumns({"shard": lit(0), "bands": bands})
    )
    finalized = []
    for level in count():
        shard_stats = members.groupBy("shard").agg(
            F.count("*").alias("size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS free"),
        )
        oversized = shard_stats.filter(
            (col("size") > max_size) & (bit_count("free") > radius)
        )
        split_bands = store(
            oversized.select("shard", _band_masks(col("free"), radius).alias("bands")),
            f"{scratch_dir}/crowded-{level}",
        )
        if split_bands.isEmpty():
            break
        finalized.append(members.join(split_bands, "shard", "left_anti"))
        members = store(
            _split_shards_by_band(members.join(split_bands, "shard")),
            f"{scratch_dir}/members-{level}",
        )
    by_shard = reduce(DataFrame.union, finalized, members).groupBy("shard")
    shards = by_shard.agg(sort_array(collect_set("fingerprint")).alias("nodes"))
    return shards.filter(size("nodes") > 1)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_tree_size: int = 2048
) -> DataFrame:
    """Cluster near duplicates and return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints that differ in at most ``radius`` bits are connected, and ``component_id`` is the
    smallest id in the connected component. Exact duplicates share a fingerprint, which is searched
    only once. ``max_tree_size`` bounds the search cost and does not affect the result.

    Null and empty texts have fingerprint 0, which is matched like any other; long texts are not
    truncated. Every input row, including duplicates, produces one output row. Null ids are ignored
    when choosing the smallest id, so ``component_id`` is null only if all ids in the group are null.
    Empty input gives empty output, and other columns are ignored.
    """
    ship_package_to_workers(docs.sparkSession)
    fingerprints = store(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    with scratch_folder(docs.sparkSession, "simhash") as scratch_dir:
        min_ids = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("component_id")
        )
        min_ids = store(min_ids, f"{scratch_dir}/distinct")
        shards = _build_shards(
            min_ids.select("fingerprint"), radius, max_tree_size, scratch_dir
        )
        shard_edges = shards.select("nodes").mapInArrow(
            partial(_find_edges, radius), "a long, b long"
        )
        edges, n_edges = store_and_count(shard_edges, f"{scratch_dir}/links")
        if n_edges:
            components = connected_components(edges).withColumnRenamed(
                "node", "fingerprint"
            )
            members = store(
                components.join(min_ids, "fingerprint"), f"{scratch_dir}/linked"
            )
            component_min_ids = members.groupBy("component").agg(
                F.min("component_id").alias("lowest")
            )
            relabeled = members.join(
                store(component_min_ids, f"{scratch_dir}/lowest"), "component"
            )
            candidate_ids = min_ids.union(relabeled.select("fingerprint", "lowest"))
            min_ids = candidate_ids.groupBy("fingerprint").agg(
                F.min("component_id").alias("component_id")
            )
        labels = store(min_ids)
    return fingerprints.join(labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each group, with its columns unchanged.

    Rows with the same id and text are deduplicated. Other rows that share an id are all kept if that
    id is the smallest in any group, and rows with a null id are always kept. Duplicate ids are
    detected in the fingerprint table, so only their texts need to be compared.
    """
    groups = group_near_duplicates(docs, shingle_words, radius)
    id_stats = groups.groupBy("doc_id").agg(
        expr("bool_or(doc_id = component_id) IS NOT FALSE AS stays"),
        F.count("*").alias("rows"),
    )
    flagged_ids, n_flagged = store_and_count(
        id_stats.filter("NOT stays OR rows > 1").drop("rows")
    )
    unique_docs = drop_by_ids(docs, flagged_ids, n_flagged)
    duplicate_ids = flagged_ids.filter("stays")
    n_duplicate_ids = duplicate_ids.count()
    if not n_duplicate_ids:
        return unique_docs
    join_condition = docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    duplicate_id_docs = docs.join(
        broadcast_if_small(duplicate_ids, n_duplicate_ids), join_condition, "left_semi"
    )
    return unique_docs.union(duplicate_id_docs.dropDuplicates(["doc_id", "text"]))
