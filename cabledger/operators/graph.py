"""Iterative graph algorithms built on joins and aggregations.

Each algorithm runs in passes and materializes their results to shared storage, so losing an
executor recomputes only part of one pass and query plans don't grow.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from cabledger.workspace import truncate_lineage, scratch_folder, store

_STEPS_PER_PASS = 6


def _relabel_nodes(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its representative (``leader``), if it has one."""
    lookup_df = leaders.selectExpr(f"node AS {node_col}", "leader AS _leader")
    joined_df = df.join(lookup_df, node_col, "left")
    return joined_df.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` id of each ``node`` in the undirected edges (``a``, ``b``).

    Uses randomized contraction until no edges remain: each node is merged into the node with the
    lowest hash among itself and its neighbours. A pass removes a constant fraction of the nodes on
    average, so even long chains take a logarithmic number of passes (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The neighbours of a high-degree node are
    aggregated, never collected into a list.
    """
    leaders_by_level = []
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        current_edges = store(edges.select("a", "b").distinct(), f"{scratch_dir}/edges")
        for level in count():
            hashed_endpoints = ", ".join(
                f"struct(xxhash64({level}, {endpoint}) AS lot, {endpoint} AS node)"
                for endpoint in "ab"
            )
            endpoints = current_edges.selectExpr(
                "explode(array(a, b)) AS node", f"least({hashed_endpoints}) AS lowest"
            )
            leaders = truncate_lineage(
                endpoints.groupBy("node").agg(expr("min(lowest).node AS leader"))
            )
            leaders_by_level.append(leaders)
            contracted_edges = (
                _relabel_nodes(
                    _relabel_nodes(current_edges, "a", leaders), "b", leaders
                )
                .filter("a <> b")
                .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
                .distinct()
            )
            edge_metrics = Observation()
            # Write a table, since checkpoints would compound these self-joins' size estimates.
            current_edges = store(
                contracted_edges.observe(edge_metrics, F.count("*").alias("n")),
                f"{scratch_dir}/{level}",
            )
            if not edge_metrics.get["n"]:
                break

    components = leaders_by_level.pop()
    for leaders in reversed(leaders_by_level):
        components = _relabel_nodes(leaders, "leader", components)
    return truncate_lineage(components.withColumnRenamed("leader", "component"))


def _build_transition_matrix(edges: DataFrame, damping: float) -> DataFrame:
    """Build transitions (``source``, ``target``, ``chance``), with self-loops held in ``stay``.

    Teleportation goes through a virtual null node, which avoids a global sum in each iteration.
    Self-loops are factored out because they only slow convergence; ``page_rank`` corrects for them
    at the end.
    """
    endpoints = edges.selectExpr(
        "inline(array("
        "struct(source, weight AS outgoing, if(source = target, weight, 0) AS looping), "
        "struct(target AS source, 0L AS outgoing, 0L AS looping)))"
    )
    nodes = truncate_lineage(
        endpoints.groupBy("source").agg(
            F.sum("outgoing").alias("outgoing"),
            expr(
                f"coalesce(try_divide({damping}D * sum(looping), sum(outgoing)), 0) AS stay"
            ),
        )
    )
    # A self-loop on the virtual node makes the chain aperiodic, so it can't oscillate forever.
    virtual_loop_prob = 1 - damping
    non_loop_edges = edges.filter("source <> target").join(nodes, "source")
    teleport_expr = f"if(outgoing > 0, {1 - damping}D, 1) / (1 - stay)"
    return (
        non_loop_edges.selectExpr(
            "source",
            "target",
            f"{damping}D * weight / outgoing / (1 - stay) AS chance",
            "stay",
        )
        .union(nodes.selectExpr("source", "NULL", teleport_expr, "stay"))
        .union(
            nodes.selectExpr(
                "NULL",
                "source",
                f"{(1 - virtual_loop_prob) / max(nodes.count(), 1)}D",
                "0",
            )
        )
        .union(
            edges.sparkSession.range(1).selectExpr(
                "NULL", "NULL", f"{virtual_loop_prob}D", "0"
            )
        )
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` by power iteration.

    With probability ``damping`` the random walk follows an edge (``source``, ``target``) chosen in
    proportion to ``weight``, a positive integer. Otherwise, or from a dangling node, it teleports
    to a random node. Iteration stops once the L1 change between passes is within ``tolerance``.
    """
    with scratch_folder(edges.sparkSession, "page-rank") as scratch_dir:
        transitions = store(
            _build_transition_matrix(edges, damping), f"{scratch_dir}/moves"
        )
        ranks = transitions.filter("source IS NULL").selectExpr(
            "target AS node", "chance AS visits"
        )
        residual = 1.0
        while residual > tolerance:
            previous_ranks = ranks
            for _ in range(_STEPS_PER_PASS):
                ranks = (
                    ranks.join(transitions, expr("node <=> source"))
                    .groupBy(col("target").alias("node"))
                    .agg(expr("sum(visits * chance) AS visits"))
                )
            ranks = truncate_lineage(ranks)
            deltas = ranks.union(previous_ranks.selectExpr("node", "-visits")).groupBy(
                "node"
            )
            residual = (
                deltas.agg(F.abs(F.sum("visits")).alias("by"))
                .agg(F.sum("by"))
                .first()[0]
            )
        self_loop_probs = transitions.filter("source IS NOT NULL AND target IS NULL")
        raw_scores = truncate_lineage(
            ranks.join(self_loop_probs, expr("node = source")).selectExpr(
                "node", "visits / (1 - stay) AS score"
            )
        )
    return raw_scores.withColumn(
        "score", col("score") / raw_scores.agg(F.sum("score")).scalar()
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``origins``, with its minimum ``cost`` and ``hops``.

    ``edges`` has columns (``source``, ``target``, ``cost``), with positive integer costs. ``hops``
    is the fewest edges among the minimum-cost paths. Each iteration extends the known paths by one
    edge (Bellman-Ford relaxation), until no path improves.
    """
    distances = origins.selectExpr("node", "0L AS cost", "0 AS hops")
    with scratch_folder(edges.sparkSession, "shortest-paths") as scratch_dir:
        # A zero-cost self-loop on each node carries its best known path into the next iteration.
        nodes = edges.select("target").union(origins.select("node")).distinct()
        augmented_edges = store(
            edges.selectExpr(
                "source AS node", "target", "cost AS price", "1 AS hop"
            ).union(nodes.selectExpr("target", "target", "0", "0")),
            f"{scratch_dir}/moves",
        )
        for num_steps in count(_STEPS_PER_PASS, _STEPS_PER_PASS):
            for _ in range(_STEPS_PER_PASS):
                distances = (
                    distances.join(augmented_edges, "node")
                    .groupBy("target")
                    .agg(
                        expr(
                            "min(struct(cost + price AS cost, hops + hop AS hops)) AS route"
                        )
                    )
                    .selectExpr("target AS node", "route.*")
                )
            distances = truncate_lineage(distances)
            if distances.filter(f"hops = {num_steps}").isEmpty():
                return distances
