import heapq
import random
from collections import defaultdict

import numpy as np
import pytest

from cabledger.operators.graph import connected_components, page_rank, shortest_paths
from cabledger.reports.queries import cell_flow_rank
from cabledger.sources.tables import create_local_df
from cabledger.sql import with_shared_views
from tests.compare import run_sql


def solve_stationary_distribution(edges, damping=0.85):
    """Return each node's stationary probability by solving the PageRank linear system."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    damped_transitions = (
        damping * weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damped_transitions.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def test_connected_components_of_chain_star_and_isolated_edges(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    isolated_edges = [(2000, 2000), (3001, 3000), (3000, 3001)]
    edges = create_local_df(spark, [*chain, *star, *isolated_edges], "a int, b int")
    nodes_by_component = defaultdict(list)
    for row in connected_components(edges).collect():
        nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000],
        [3000, 3001],
    ]


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 3), (1, 1, 1), (2, 3, 1), (3, 1, 2), (3, 4, 1), (5, 5, 9), (6, 1, 1)],
        [(1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 5, 1)],
        [(1, 1, 1), (2, 2, 5)],
    ],
    ids=["dead end and island", "closed cycle", "only loops"],
)
def test_page_rank_matches_stationary_distribution(spark, edges):
    result = page_rank(
        create_local_df(spark, edges, "source int, target int, weight bigint")
    ).collect()
    assert {row.node: row.score for row in result} == pytest.approx(
        solve_stationary_distribution(edges), abs=1e-8
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_cell_flow_rank_matches_stationary_distribution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    flows_sql = (
        "SELECT from_x, from_y, to_x, to_y, count(*) AS n FROM cell_trips GROUP BY ALL"
    )
    edges = [
        ((row["from_x"], row["from_y"]), (row["to_x"], row["to_y"]), row["n"])
        for row in run_sql(with_shared_views(flows_sql), data_dir).to_pylist()
    ]
    rows_by_cell = {
        (row.cell_x, row.cell_y): row
        for row in cell_flow_rank(spark, data_dir).collect()
    }
    assert {cell: row.score for cell, row in rows_by_cell.items()} == pytest.approx(
        solve_stationary_distribution(edges), rel=1e-7
    )
    for cell, row in rows_by_cell.items():
        assert row.departures == sum(n for source, _, n in edges if source == cell)
        assert row.arrivals == sum(n for _, target, n in edges if target == cell)


def test_shortest_paths_match_dijkstra(spark):
    rng = random.Random(3)
    edges = [(i, i + 1, 1) for i in range(20)] + [(99, 0, 1)]
    for _ in range(90):
        edges.append((rng.randrange(40), rng.randrange(15, 40), rng.randint(8, 20)))
    expected, queue = {}, [(0, 0, 0)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in expected:
            expected[node] = (cost, hops)
            for source, target, edge_cost in edges:
                if source == node:
                    heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
    result = shortest_paths(
        create_local_df(spark, edges, "source int, target int, cost int"),
        create_local_df(spark, [(0,)], "node int"),
    )
    assert {row.node: (row.cost, row.hops) for row in result.collect()} == expected
