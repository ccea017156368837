"""Grid-based search for points that have a nearby neighbour, without enumerating all pairs.

Space is divided into cells small enough that any two points in a cell are within tolerance. A cell
with several owners is therefore resolved immediately, so denser data needs fewer comparisons.
Other cells are compared by bounding box, first within their own block. Only unresolved cells are
replicated to nearby blocks, and points are compared only where bounding boxes are inconclusive.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from cabledger.functions import alias_columns
from cabledger.functions.clock import floor_to_multiple
from cabledger.operators.skew import find_hot_keys, split_skewed_join
from cabledger.workspace import store, stored_briefly

# Maps each axis (an integer column) to the maximum distance between neighbours along it.
AxisTolerances = Mapping[str, int]

# Cells per axis in a search block. This bounds the block size, so no block can be a hot key. Wider
# blocks would need less cell replication, but far more comparisons in dense data.
_BLOCK_CELLS = 4

# Unresolved cells are mostly in sparse regions, so they search blocks wider by this factor.
_BLOCK_SCALE_FACTOR = 2


def _cell_columns(reach: AxisTolerances) -> list[str]:
    return [f"{axis}_cell" for axis in reach]


def _all_axes_predicate(reach: AxisTolerances, template: str) -> str:
    return " AND ".join(template.format(axis=axis, reach=reach[axis]) for axis in reach)


def _cell_coordinates(
    reach: AxisTolerances, col_template: str = "{axis}"
) -> list[Column]:
    """Derive cell coordinates from a point or bounding box, so they needn't be shuffled."""
    return [
        floor_to_multiple(col_template.format(axis=axis), tolerance + 1).alias(
            f"{axis}_cell"
        )
        for axis, tolerance in reach.items()
    ]


def _block_sizes(reach: AxisTolerances, scale_factor: int = 1) -> dict[str, int]:
    return {
        axis: scale_factor * _BLOCK_CELLS * (tolerance + 1)
        for axis, tolerance in reach.items()
    }


def _boxes_within_tolerance(
    reach: AxisTolerances, left_prefix: str, right_prefix: str
) -> str:
    """Build a predicate that all points of two boxes, given by column prefix, are in tolerance."""
    return " AND ".join(
        _all_axes_predicate(
            reach, f"{a}{{axis}}_min + {a}{{axis}}_size - {b}{{axis}}_min <= {{reach}}"
        )
        for a, b in ((left_prefix, right_prefix), (right_prefix, left_prefix))
    )


def _resolve_cells_within_blocks(
    points: DataFrame, reach: AxisTolerances, owner: str
) -> DataFrame:
    box_aggs = {
        **{f"{axis}_min": F.min(axis) for axis in reach},
        **{f"{axis}_size": F.max(axis) - F.min(axis) for axis in reach},
        "sole_owner": when(F.min(owner) == F.max(owner), F.min(owner)),
    }
    cells = points.groupBy("block", *_cell_coordinates(reach)).agg(
        *alias_columns(box_aggs)
    )
    blocks = cells.groupBy("block").agg(collect_list(struct(*box_aggs)).alias("cells"))
    is_neighbour = f"{_boxes_within_tolerance(reach, 'own.', 'near.')} AND NOT (own.sole_owner <=> near.sole_owner)"
    is_resolved = f"own.sole_owner IS NULL OR exists(cells, near -> {is_neighbour})"
    return blocks.selectExpr(
        f"inline(transform(cells, own -> named_struct('box', own, '_settled', {is_resolved})))"
    ).select("box.*", "_settled")


def _summarise_cells(points: DataFrame, reach: AxisTolerances, owner: str) -> DataFrame:
    """Compute each cell's bounding box and ``sole_owner``, which is null if it has several owners.

    ``_settled`` is true if every point in the cell is guaranteed a neighbour within its block.
    Non-hot blocks are shuffled only once; hot blocks are pre-aggregated to cells first.
    """
    block_id = xxhash64(
        *(floor_to_multiple(axis, size) for axis, size in _block_sizes(reach).items())
    )
    points = points.select(*reach, owner, block_id.alias("block"))
    hot_keys = find_hot_keys(points, points.limit(0), ["block"])
    non_hot_df = (hot_keys.without(points) if hot_keys else points).repartition("block")
    subsets = [non_hot_df, hot_keys.within(points)] if hot_keys else [non_hot_df]
    return reduce(
        DataFrame.union,
        (_resolve_cells_within_blocks(df, reach, owner) for df in subsets),
    )


def _replicate_to_nearby_blocks(cells: DataFrame, reach: AxisTolerances) -> DataFrame:
    """Replicate each cell to every widened ``block`` within tolerance of its bounding box."""
    replicated_df = cells
    for axis, size in _block_sizes(reach, _BLOCK_SCALE_FACTOR).items():
        first_block = floor_to_multiple(col(f"{axis}_min") - reach[axis], size)
        last_block = floor_to_multiple(
            col(f"{axis}_min") + col(f"{axis}_size") + reach[axis], size
        )
        replicated_df = replicated_df.withColumn(
            f"{axis}_at", explode(sequence(first_block, last_block, lit(size)))
        )
    return replicated_df.select(
        *cells.columns, xxhash64(*(f"{axis}_at" for axis in reach)).alias("block")
    )


def _compare_bounding_boxes(cells: DataFrame, reach: AxisTolerances) -> DataFrame:
    """Resolve the remaining cells by bounding box where possible, and list candidate cells."""
    unresolved_cells = _replicate_to_nearby_blocks(cells.filter("NOT _settled"), reach)
    block_sizes = _block_sizes(reach, _BLOCK_SCALE_FACTOR)
    candidate_cells = cells.select(
        *(col(name).alias(f"near_{name}") for name in cells.columns),
        xxhash64(
            *(
                floor_to_multiple(f"{axis}_min", size)
                for axis, size in block_sizes.items()
            )
        ).alias("block"),
    )
    may_have_neighbour = _all_axes_predicate(
        reach,
        "near_{axis}_min - {axis}_min - {axis}_size <= {reach} "
        "AND {axis}_min - near_{axis}_min - near_{axis}_size <= {reach}",
    )
    cell_pairs = unresolved_cells.join(candidate_cells, "block").filter(
        f"{may_have_neighbour} AND NOT (sole_owner <=> near_sole_owner)"
    )

    # Only adjacent cells remain, so the collected list has fewer than 3 ** axes entries.
    return cell_pairs.groupBy(*_cell_coordinates(reach, "{axis}_min")).agg(
        expr(f"bool_or({_boxes_within_tolerance(reach, '', 'near_')})").alias(
            "_settled"
        ),
        collect_list(struct(*_cell_coordinates(reach, "near_{axis}_min"))).alias(
            "_near_cells"
        ),
    )


def find_points_with_neighbour(
    points: DataFrame, reach: AxisTolerances, owner: str
) -> DataFrame:
    """Return the points within ``reach``, on every axis, of a point with a different ``owner``.

    ``points`` must have distinct rows and no null owners or coordinates. It is scanned several
    times, so pass a materialized DataFrame.
    """
    output_cols = points.columns
    cell_cols = _cell_columns(reach)
    points = points.select("*", *_cell_coordinates(reach))
    with stored_briefly(_summarise_cells(points, reach, owner)) as cells:
        resolved_cells = cells.filter("_settled").select(
            *_cell_coordinates(reach, "{axis}_min"), "_settled"
        )
        cell_statuses = resolved_cells.unionByName(
            _compare_bounding_boxes(cells, reach), allowMissingColumns=True
        )
        # The inner join keeps only points with a nearby cell that contains a different owner.
        candidates = store(points.join(cell_statuses, cell_cols))

    def semi_join_neighbours(
        unresolved_df: DataFrame, other_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        predicates = [
            *(f"own.{key} = other.{key}" for key in join_keys),
            _all_axes_predicate(reach, "abs({axis} - other_{axis}) <= {reach}"),
            f"{owner} <> other_{owner}",
        ]
        condition = expr(" AND ".join(predicates))
        matched_df = unresolved_df.alias("own").join(
            other_df.alias("other"), condition, "left_semi"
        )
        return matched_df.select(*output_cols)

    # Proximity is symmetric, so any neighbour of a point is also among the candidates.
    join_specs = split_skewed_join(
        candidates.filter("NOT _settled").select(*output_cols, inline("_near_cells")),
        candidates.selectExpr(
            *cell_cols, *(f"{name} AS other_{name}" for name in (*reach, owner))
        ),
        cell_cols,
    )
    confirmed_df = reduce(
        DataFrame.union, (semi_join_neighbours(*spec) for spec in join_specs)
    )
    return (
        candidates.filter("_settled")
        .select(*output_cols)
        .union(confirmed_df.distinct())
    )
