"""Exact set similarity self-join under Jaccard distance, using recursive Voronoi partitioning.

Pivots are sampled for each region, and every set is assigned to the cell of its nearest pivot. By
the triangle inequality, sets in different cells can only match if both lie in a window along the
boundary between those cells. Each cell and each pair of adjacent windows therefore becomes a new
region, which is split recursively (after Jacox and Samet, 2008). No pair of sets is compared twice.

Regions too large for one task are split with a Spark shuffle per level. The recursion then
continues within the task until a region is tiny or too dense for pivots to separate its sets.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from tillbook.llm.arrays import (
    from_binary_array,
    splitmix64,
    run_start_mask,
    spread,
    segment_sums,
)
from tillbook.llm.steps import materialize
from tillbook.operators.joins import lookup

# Maximum number of elements in a region joined by one task. Each set counts as at least
# _MIN_MEMBER_LOAD elements, which also caps the number of sets.
REGION_CAPACITY = 1_000_000
_MIN_MEMBER_LOAD = 1024

# Regions with at most this many sets are never split, regardless of set size.
_TINY_REGION_SIZE = 8

_MAX_PIVOTS = 16

# Near-duplicates are all closest to the same central pivot, which causes skew. When splitting an
# oversized region, each set is hashed to one of the pivots within this slack of its nearest pivot
# distance, and the windows widen to match. The slack doubles per level until cells are balanced.
_INITIAL_SLACK = 0.15

# Elements in more sets than this are counted by matrix multiplication, the rest pairwise.
_RARE_ELEMENT_THRESHOLD = 32
_MATRIX_COLUMNS = 1024

# Two members of a region are compared only if their ``sides`` bitmasks are disjoint. Each bit marks
# one side of a window pair; members on the same side are compared in their own cell instead.
_MEMBERS_SCHEMA = "region long, sides long, node long, weight long, elements binary"
_MAX_LEVELS = 31


def join_within_regions(
    sets: DataFrame, threshold: Fraction, capacity: int = REGION_CAPACITY
) -> DataFrame:
    """Match sets within each region whose Jaccard similarity is at least ``threshold``.

    ``sets`` has ``region``, a unique ``node``, a ``weight`` and packed, distinct ``elements``.
    Matches are aggregated rather than listed: summing ``linked_weight`` by ``node`` gives the total
    weight of its neighbours, and the ``node``-``root`` edges preserve the connected components.
    """

    def join_region(members: pa.Table) -> pa.Table:
        subregions = _split_region_locally(members, radius)
        return pa.concat_tables(
            _join_all_pairs(region, threshold) for region in subregions
        )

    radius = float(1 - threshold)
    members = sets.withColumn("sides", lit(0).cast("long"))
    partitioned_df = reduce(
        DataFrame.unionByName, _split_oversized_regions(members, radius, capacity)
    )
    return partitioned_df.groupBy("region").applyInArrow(
        join_region, "node long, root long, linked_weight long"
    )


def _split_oversized_regions(
    members: DataFrame, radius: float, capacity: int
) -> Iterator[DataFrame]:
    load = greatest(length("elements") / 8, lit(_MIN_MEMBER_LOAD))
    load = least(load, lit(capacity / _TINY_REGION_SIZE))
    for level in count():
        region_loads = members.groupBy("region").agg(
            (F.sum(load) / capacity).alias("overload")
        )
        oversized = materialize(region_loads.filter(col("overload") > 1))
        if oversized.isEmpty():
            yield members
            return
        yield lookup(members, oversized, "region", "anti")
        members = materialize(
            _split(lookup(members, oversized, "region", "inner"), radius, level)
        )


def _split(members: DataFrame, radius: float, level: int) -> DataFrame:
    """Split regions into cells and windows, replicating each region's pivots to all its slices."""
    slack = _INITIAL_SLACK * 2**level

    def hash_bucket(n_buckets: Column, name: str) -> Column:
        return pmod(xxhash64("node", lit(level), lit(name)), n_buckets).alias(name)

    def assign_slice(sets: pa.Table, pivots: pa.Table) -> pa.Table:
        return _assign_to_cells(
            sets, pivots.sort_by("cell")["pivot"], radius, slack, level
        )

    # A window pair can be as large as two cells, and a slice is replicated at most once per cell.
    n_cells = least(ceil(3 * col("overload")), lit(_MAX_PIVOTS))
    n_slices = ceil(4 * col("overload"))
    pivots = (
        members.groupBy("region", "overload", hash_bucket(n_cells, "cell"))
        .agg(min_by("elements", xxhash64("node", lit(level))).alias("elements"))
        .select("region", "cell", "elements", explode(sequence(lit(0), n_slices - 1)))
        .toDF("pivot_region", "cell", "pivot", "pivot_slice")
    )
    by_slice = members.select("*", hash_bucket(n_slices, "slice")).groupBy(
        "region", "slice"
    )
    with_pivots = by_slice.cogroup(pivots.groupBy("pivot_region", "pivot_slice"))
    return with_pivots.applyInArrow(assign_slice, _MEMBERS_SCHEMA)


def _split_region_locally(members: pa.Table, radius: float) -> Iterator[pa.Table]:
    """Recursively split a region in memory while each split saves at least 25% of comparisons."""
    level = (int(members["sides"].to_numpy().max()).bit_length() + 1) // 2
    if len(members) > _TINY_REGION_SIZE and level < _MAX_LEVELS:
        hash_order = np.argsort(
            splitmix64(members["node"].to_numpy().view(np.uint64) ^ len(members))
        )
        pivots = members["elements"].take(
            hash_order[: min(isqrt(len(members)), _MAX_PIVOTS)]
        )
        # Drop pivots that are too close together, as all their sets would fall in the windows.
        is_close = np.tril(_compute_pivot_distances(pivots, pivots) <= 3 * radius, -1)
        assigned = _assign_to_cells(
            members, pivots.filter(~is_close.any(axis=1)), radius, 0, level
        )
        region_ids, sizes = np.unique(assigned["region"].to_numpy(), return_counts=True)
        if sizes @ sizes <= 0.75 * len(members) ** 2:
            for region_id in region_ids:
                yield from _split_region_locally(
                    assigned.filter(pc.equal(assigned["region"], region_id)), radius
                )
            return
    yield members


def _assign_to_cells(
    members: pa.Table, pivots: pa.ChunkedArray, radius: float, slack: float, level: int
) -> pa.Table:
    """Return one row for each member's cell, plus one for each boundary window it falls in."""
    distances = _compute_pivot_distances(members["elements"], pivots)
    region, sides, node = (
        members[name].to_numpy() for name in ("region", "sides", "node")
    )

    seeds = splitmix64(node.view(np.uint64) + splitmix64(region.view(np.uint64)))
    priorities = splitmix64(
        seeds[:, None] + np.arange(len(pivots), dtype=np.uint64)
    ) | np.uint64(1)
    is_near = distances <= distances.min(axis=1, keepdims=True) + slack
    assigned_cells = (priorities * is_near).argmax(axis=1)

    distance_deltas = distances - np.take_along_axis(
        distances, assigned_cells[:, None], axis=1
    )
    rows, other_cell = np.nonzero(distance_deltas <= 2 * radius + slack + 1e-9)
    own_cell = assigned_cells[rows]
    pair_id = (
        np.minimum(own_cell, other_cell) * _MAX_PIVOTS
        + np.maximum(own_cell, other_cell)
        + 1
    )
    side_bits = (own_cell < other_cell) + 2 * (own_cell > other_cell)
    region_columns = {
        "region": splitmix64(
            splitmix64(region[rows].view(np.uint64)) + pair_id.view(np.uint64)
        ).view(np.int64),
        "sides": sides[rows] | side_bits << 2 * level,
    }
    passthrough_columns = {
        name: members[name].take(rows) for name in ("node", "weight", "elements")
    }
    return pa.table(region_columns | passthrough_columns)


def _compute_pivot_distances(
    sets: pa.ChunkedArray, pivots: pa.ChunkedArray
) -> np.ndarray:
    elements, offsets = from_binary_array(sets)
    pivot_elements, pivot_offsets = from_binary_array(pivots)
    distances = []
    for pivot in np.split(pivot_elements, pivot_offsets[1:-1]):
        overlaps = segment_sums(
            pc.is_in(elements, pa.array(pivot)).to_numpy(zero_copy_only=False), offsets
        )
        distances.append(1 - overlaps / (np.diff(offsets) + len(pivot) - overlaps))
    return np.column_stack(distances)


def _join_all_pairs(members: pa.Table, threshold: Fraction) -> pa.Table:
    elements, offsets = from_binary_array(members["elements"])
    sides, node, weight = (
        members[name].to_numpy() for name in ("sides", "node", "weight")
    )
    sizes = np.diff(offsets)
    overlaps = _compute_intersection_sizes(elements, sizes)
    adjacency = np.zeros(overlaps.shape, bool)
    linked_weight = np.zeros(len(node), np.int64)
    for row, intersection in enumerate(overlaps):
        union = sizes[row] + sizes - intersection
        is_similar = (
            np.int64(threshold.denominator) * intersection
            >= threshold.numerator * union
        )
        adjacency[row] = is_similar & (sides & sides[row] == 0)
        adjacency[row, row] = False
        linked_weight[row] = weight[adjacency[row]].sum()
    edges = pa.table(
        {
            "node": node,
            "root": node[_find_component_roots(adjacency)],
            "linked_weight": linked_weight,
        }
    )
    return edges.filter(linked_weight > 0)


def _compute_intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of intersection sizes between each set and every other set."""
    order = np.argsort(elements)
    set_indices = spread(sizes)[0][order]
    element_ids = np.cumsum(run_start_mask(elements[order]))
    is_frequent = np.bincount(element_ids)[element_ids] > _RARE_ELEMENT_THRESHOLD
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)

    positions = np.flatnonzero(~is_frequent)
    padded_ids = np.append(element_ids, -1)
    for gap in count(1):
        positions = positions[padded_ids[positions + gap] == padded_ids[positions]]
        if len(positions) == 0:
            break
        np.add.at(
            overlaps.ravel(),
            set_indices[positions] * len(sizes) + set_indices[positions + gap],
            np.int32(1),
        )
    overlaps = overlaps + overlaps.T

    set_indices = set_indices[is_frequent]
    element_ids = np.cumsum(run_start_mask(element_ids[is_frequent])) - 1
    for start in range(0, element_ids.max(initial=-1) + 1, _MATRIX_COLUMNS):
        block = slice(*np.searchsorted(element_ids, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sizes), element_ids[block][-1] - start + 1), np.float32
        )
        incidence[set_indices[block], element_ids[block] - start] = 1
        np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
