"""Build a prefix trie of conversation turns using van Emde Boas recursion.

The trie is split at half its height into an upper trie and one lower forest under each node at that
depth, called a *cut*. Once the prefixes that end at the cuts have ids, the parts are independent
and are built in parallel by splitting them recursively. At height 1, equal ids merge into one node.

Each descendant of a node belongs to exactly one of the lower forests whose cut is at or below that
node, and a conversation passes through only a logarithmic number of those cuts. Subtree totals are
therefore computed by adding each forest's totals to the upper path that leads to it, instead of
aggregating level by level. Texts are hashed up front and never shuffled.

A conversation is a sequence of *steps*: one for the root, then one per turn. A *segment* is the
part of a conversation within one of the trees being built, and has these columns:

==================  ==========================================================================
``depth``           the depth of its first step
``steps``           its steps, split across rows if they exceed the per-row limit
``top``, ``bottom`` the ids of the prefix before the tree and the prefix at its last level
``above``           the cuts whose lower forests contain the segment
``below``           the cuts its conversation continues past, and whose upper path contains it
==================  ==========================================================================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from cabledger.llm.batches import sanitize_text
from cabledger.operators.lookup import join_lookup_table
from cabledger.operators.numbering import add_row_numbers
from cabledger.workspace import (
    broadcast_if_small,
    scratch_folder,
    store,
    store_and_count,
)

_NODE_ID_BYTES = 16
_POSITION_COLUMNS = ("top", "bottom", "above", "below")


@dataclass(frozen=True)
class Trie:
    """``nodes`` has one row per distinct prefix; ``ends`` maps each ``conv_id`` to its last ``node``.

    ==================  ========================================================================
    ``node``            the 128-bit id of the prefix; ``parent`` is null for the root
    ``depth``           the number of turns in the prefix
    ``conv_id``         the minimum id of the ``n_convs`` conversations that share the prefix
    ``parent_conv_id``  the ``conv_id`` of the parent node
    ``turn_digest``     the digest of the last turn, which has ``size`` tokens
    ``n_children``      the number of child nodes
    ``n_leaves``        the number of leaves in the subtree, including the node if it is a leaf
    ``saved_tokens``    subtree tokens saved by processing each node once, not per conversation
    ==================  ========================================================================
    """

    nodes: DataFrame
    ends: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root)."""
        turn_contents = turns.select(
            "conv_id", _turn_digest().alias("turn_digest"), *_role_and_text()
        )
        return self.nodes.join(
            turn_contents.distinct(), ["conv_id", "turn_digest"], "left"
        )


def _digest(*parts: Column | str) -> Column:
    return substring(unhex(sha2(concat(*parts), 256)), 1, _NODE_ID_BYTES)


def _role_and_text() -> list[Column]:
    return [sanitize_text(name).alias(name) for name in ("role", "text")]


def _turn_digest() -> Column:
    role, text = _role_and_text()
    return _digest(octet_length(role), lit(":"), role, text)


def _build_step_sequences(
    turns: DataFrame,
    conv_ids: DataFrame,
    size: Column,
    steps_per_row: int,
    scratch_dir: str,
) -> DataFrame:
    """Chunk each conversation's ``steps`` into rows of ``steps_per_row``, starting at ``depth``."""
    hashed_turns = turns.select(
        "conv_id",
        "turn",
        _turn_digest().alias("digest"),
        size.cast("long").alias("size"),
    )
    numbered = add_row_numbers(
        hashed_turns, "depth", ["turn", "digest"], ["conv_id"], f"{scratch_dir}/turns"
    )
    roots = conv_ids.distinct().selectExpr(
        "conv_id", "0L AS depth", "X'' AS digest", "0L AS size"
    )
    return (
        roots.union(numbered.select(*roots.columns))
        .groupBy("conv_id", expr(f"depth - depth % {steps_per_row}").alias("start"))
        .agg(sort_array(collect_list(struct("depth", "digest", "size"))).alias("steps"))
        .withColumnRenamed("start", "depth")
    )


def _split_positions(cut: Column, has_lower_half: Column) -> list[list[Column]]:
    """Return the ``_POSITION_COLUMNS`` for the upper and lower halves of a segment."""
    cuts_below = when(has_lower_half, array_append("below", cut)).otherwise(
        col("below")
    )
    upper = col("top"), cut, col("above"), cuts_below
    lower = cut, col("bottom"), array_append("above", cut), col("below")
    return [
        [value.alias(name) for value, name in zip(half, _POSITION_COLUMNS)]
        for half in (upper, lower)
    ]


def _split_within_rows(segments: DataFrame, half: int) -> DataFrame:
    """Split single-row segments at half height, without a shuffle."""
    upper_steps, lower_steps = (
        F.slice("steps", start, half).alias("steps") for start in (1, half + 1)
    )
    upper_digests = array_join(
        transform(upper_steps, lambda step: F.hex(step["digest"])), ""
    )
    cut = when(F.size("steps") >= half, _digest(F.hex("top"), upper_digests))
    has_lower_half = F.size("steps") > half
    upper, lower = _split_positions(col("cut"), has_lower_half)
    halves = array(
        struct("depth", upper_steps, *upper),
        struct((col("depth") + half).alias("depth"), lower_steps, *lower),
    )
    non_empty_halves = F.slice(halves, 1, has_lower_half.cast("int") + 1)
    return segments.withColumn("cut", cut).select("conv_id", inline(non_empty_halves))


def _split_across_rows(segments: DataFrame, half: int, scratch_dir: str) -> DataFrame:
    """Split multi-row segments, deriving the cut id from an order-independent XOR of row hashes."""
    tree_index = expr(f"depth div {2 * half}").alias("tree")
    in_upper = col("depth") % (2 * half) < half
    row_hash = sha2(to_json("steps"), 256)
    xor_hashes = (
        bit_xor(when(in_upper, xxhash64(lit(salt), row_hash))) for salt in range(2)
    )
    segment_hashes = (
        segments.filter(col("reach") >= half)
        .groupBy("conv_id", tree_index, "top")
        .agg(array(*xor_hashes).alias("lanes"), F.sum(F.size("steps")).alias("length"))
        .filter(col("length") >= half)
    )
    cut = _digest(F.hex("top"), to_json("lanes")).alias("cut")
    cuts = store_and_count(
        segment_hashes.select("conv_id", "tree", cut, "length"),
        f"{scratch_dir}/cuts-{half}",
    )
    upper, lower = _split_positions(col("cut"), col("length") > half)
    position_cols = (
        when(in_upper, a).otherwise(b).alias(n)
        for a, b, n in zip(upper, lower, _POSITION_COLUMNS)
    )
    joined = segments.select("*", tree_index).join(
        broadcast_if_small(*cuts), ["conv_id", "tree"], "left"
    )
    return joined.select("conv_id", "depth", "steps", "reach", *position_cols)


def _build_edges(
    segments: DataFrame, height: int, steps_per_row: int, scratch_dir: str
) -> DataFrame:
    """Recursively split the segments of trees of ``height`` into single edges between prefix ids."""
    if height == 1:
        return segments
    half = height // 2
    if half < steps_per_row:
        return _build_edges(
            _split_within_rows(segments, half), half, steps_per_row, scratch_dir
        )
    return _build_edges(
        _split_across_rows(segments, half, scratch_dir),
        half,
        steps_per_row,
        scratch_dir,
    )


def _visits(sequences: DataFrame, steps_per_row: int, scratch_dir: str) -> DataFrame:
    """Return one row for each conversation and each ``node`` on its path."""
    max_steps = sequences.agg(F.max(col("depth") + F.size("steps"))).first()[0] or 1
    segments = sequences.selectExpr(
        "*",
        "X'' AS top",
        "binary(NULL) AS bottom",
        "CAST(array() AS array<binary>) AS above",
        "CAST(array() AS array<binary>) AS below",
        # Upper bound on the conversation's step count, so short ones can skip the large splits.
        f"if(depth + size(steps) < {steps_per_row}, size(steps), {max_steps}) AS reach",
    )
    # The height must exceed the longest conversation so every prefix ends at a cut and gets an id.
    edges = _build_edges(
        segments, 1 << max_steps.bit_length(), steps_per_row, scratch_dir
    )
    return edges.selectExpr(
        "conv_id",
        "depth",
        "bottom AS node",
        "if(depth > 0, top, NULL) AS parent",
        "steps[0].digest AS turn_digest",
        "steps[0].size AS size",
        "above",
        "below",
    )


def _aggregate_subtrees(
    nodes: DataFrame, visits: DataFrame, scratch_dir: str
) -> DataFrame:
    """Compute ``n_children`` and the subtree totals ``forks`` and ``saved`` per internal ``node``.

    Each child of a node after the first counts as a fork, so a subtree has ``forks + 1`` leaves.
    """
    child_totals = (
        nodes.filter("depth > 0")
        .groupBy("parent", "above")
        .agg(
            count("*").alias("n_children"),
            F.sum("saved").alias("saved"),
            F.min("conv_id"),
        )
    )
    child_totals = store(
        child_totals.toDF(*child_totals.columns[:-1], "conv_id"),
        f"{scratch_dir}/families",
    )
    forest_totals = (
        child_totals.withColumn("cut", explode("above"))
        .groupBy("cut")
        .agg(
            F.sum(col("n_children") - 1).alias("forks"),
            F.sum("saved").alias("saved"),
            F.min("conv_id").alias("conv_id"),
        )
    )
    # All conversations through a cut share the path above it, so one representative is enough.
    forest_totals = store(
        forest_totals.filter("forks > 0 OR saved <> 0"), f"{scratch_dir}/forests"
    )
    paths = visits.select("conv_id", "node", explode("below").alias("cut"))
    contributions = paths.join(forest_totals, ["cut", "conv_id"]).select(
        "node", "forks", "saved"
    )
    child_counts = child_totals.selectExpr("parent AS node", "n_children")
    return (
        contributions.unionByName(child_counts, allowMissingColumns=True)
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in ("n_children", "forks", "saved")))
    )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    size: Column | None = None,
    steps_per_row: int = 256,
) -> Trie:
    """Build a conversation prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are compared by role and text. ``conv_ids`` may list additional conversations, which have
    no turns and end at the root. ``size`` computes a turn's token count from its role and text, and
    defaults to the text's length in code points. ``steps_per_row``, a power of two, limits how many
    steps of a conversation are collected into one row and does not affect the counts.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. A duplicate row counts
    as another turn. A null role or text is treated as empty, and long texts and conversations are
    not truncated. Rows with a null ``conv_id`` are dropped and other columns are ignored. With no
    conversations, the trie is empty and has no root.
    """
    if steps_per_row.bit_count() != 1:
        raise ValueError("steps_per_row must be a power of two.")
    turns = turns.filter("conv_id IS NOT NULL")
    all_conv_ids = turns.select("conv_id")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(conv_ids.select("conv_id").dropna())
    size = length(sanitize_text()) if size is None else coalesce(size, lit(0))
    with scratch_folder(turns.sparkSession, "trie") as scratch_dir:
        sequences = _build_step_sequences(
            turns, all_conv_ids, size, steps_per_row, scratch_dir
        )
        sequences = store(sequences, f"{scratch_dir}/sequences")
        visits = store(
            _visits(sequences, steps_per_row, scratch_dir), f"{scratch_dir}/visits"
        )
        nodes = store(
            visits.groupBy("node", "parent", "depth", "turn_digest", "size", "above")
            .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"))
            .withColumn("saved", (col("n_convs") - 1) * col("size")),
            f"{scratch_dir}/nodes",
        )
        subtree_totals = _aggregate_subtrees(
            nodes, visits, scratch_dir
        ).withColumnRenamed("saved", "saved_under")
        nodes_with_totals = store(
            nodes.drop("above").join(subtree_totals, "node", "left")
        )
        ends = store(visits.filter(F.size("below") == 0).select("conv_id", "node"))
    # The join key may be skewed: the root or a common first turn can be the parent of most nodes.
    parents = nodes_with_totals.filter("n_children > 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "n_children"
    )
    trie_nodes = join_lookup_table(
        nodes_with_totals, parents, "parent", uses="n_children"
    ).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "coalesce(n_children, 0) AS n_children",
        "1 + coalesce(forks, 0) AS n_leaves",
        "saved + coalesce(saved_under, 0) AS saved_tokens",
        "node",
        "parent",
        "turn_digest",
        "size",
    )
    return Trie(trie_nodes, ends)
