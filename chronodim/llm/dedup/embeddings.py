"""Exact near-duplicate vector search by cosine similarity, using a distributed cover tree.

1. Identical vectors are deduplicated into a single weighted point.
2. The top of the tree is a set of cells around well-separated centres from a bounded sample. Each
   point is assigned to its nearest centre, and covering radii are computed from all points.
3. Each cell is salted into blocks of bounded size, and one task builds each block's subtree.
4. Cell pairs are pruned by their radii. For each remaining block pair, one task runs the dual-tree
   traversal and returns edge counts and a spanning forest, never the matching pairs themselves.

The sample only affects partitioning, not the results. Pruning effectiveness depends on the data.
No exact bound can prune uniformly distributed high-dimensional vectors, in which case all block
pairs are compared by matrix multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    expr,
    forall,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from chronodim.llm.batches import offsets_from_counts, group_positions
from chronodim.llm.dedup.cover_tree import (
    MARGIN,
    CoverTree,
    find_close_node_pairs,
    cosine_to_distance,
    farthest_first,
)
from chronodim.llm.dedup.groups import find_connected_components, with_component
from chronodim.llm.runtime import ship_package, stored
from chronodim.operators.joins import lookup_join

SAMPLES_PER_CELL = 16
MIN_BLOCK_ROWS = 8192
MAX_BLOCK_BYTES = 32 * 1024 * 1024
PAIRS_PER_CORE = 4


def embedding_groups(
    df: DataFrame,
    min_cosine: float = 0.9,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int | None = None,
    max_cells: int = 512,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per integer ``key`` with ``n_links``, ``component_id`` and ``kept``. Two vectors
    are linked if their cosine similarity, in double precision, is at least ``min_cosine``. The
    component ID is the smallest key in the component, and that vector is marked as kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are invalid and
    have no links. Vectors of different dimensions are never linked. Duplicate keys are reduced to
    their smallest valid vector. Null keys produce one kept row with a null component and no links.

    Args:
        block_rows: Approximate number of vectors per block; each task holds two blocks. By default
            it scales with the input, up to ``MAX_BLOCK_BYTES``.
        max_cells: Limits the number of top-level cells, and therefore the sample used to select
            their centres (``SAMPLES_PER_CELL`` vectors per cell).
    """
    ship_package(df.sparkSession)
    values = col(vector).cast("array<double>")
    is_valid = (
        col(key).isNotNull()
        & forall(values, lambda value: F.abs(value) < float("inf"))
        & exists(values, lambda value: value != 0)
    )
    cleaned_df = df.select(
        col(key).cast("long").alias("key"), when(is_valid, values).alias("vector")
    )
    deduped_df = stored(cleaned_df.groupBy("key").agg(F.min("vector").alias("vector")))
    points_df = stored(
        deduped_df.dropna()
        .groupBy("vector")
        .agg(F.min("key").alias("id"), expr("count(*) AS weight"))
    )
    num_points, max_dim = points_df.select(count("*"), F.max(F.size("vector"))).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    block_rows = block_rows or _max_block_rows(num_points, max_dim or 1, cores)
    centres = _select_centres(points_df, min(ceil(num_points / block_rows), max_cells))
    assigned_df = stored(_assign_cells(points_df, centres))
    layout = _BlockLayout.of(assigned_df, centres, block_rows, min_cosine)
    matches_df = stored(
        _traverse_tree_pairs(_build_trees(assigned_df, layout), min_cosine)
    )

    components_df = find_connected_components(
        matches_df.where("id != anchor").selectExpr("id AS member", "anchor")
    )
    neighbour_counts_df = matches_df.groupBy("id").agg(
        F.sum("neighbours").alias("neighbours")
    )
    groups_df = with_component(
        points_df.join(neighbour_counts_df, "id", "left"), components_df
    )
    return lookup_join(deduped_df, groups_df, ["vector"]).select(
        col("key").alias(key),
        expr("coalesce(neighbours, 0) + coalesce(weight, 1) - 1 AS n_links"),
        expr("coalesce(component, key) AS component_id"),
        expr("coalesce(component = key, true) AS kept"),
    )


def _max_block_rows(num_points: int, dim: int, cores: int) -> int:
    """Size blocks to give just enough pairs for all cores, as each block is shuffled per pair."""
    target_rows = max(num_points / sqrt(2 * PAIRS_PER_CORE * cores), MIN_BLOCK_ROWS)
    return ceil(min(target_rows, MAX_BLOCK_BYTES / (dim * np.dtype(float).itemsize)))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension as matrix rows and L2-normalise them without overflow."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_length(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    dims = pc.list_value_length(rows["vector"])
    for dim in pc.unique(dims).to_pylist():
        yield dim, rows.filter(pc.equal(dims, dim))


def _select_centres(points_df: DataFrame, num_centres: int) -> list[np.ndarray]:
    """Select about ``num_centres`` unit vectors from a sample, stratified by dimension."""
    sample_df = points_df.orderBy(xxhash64("id")).limit(num_centres * SAMPLES_PER_CELL)
    sample = sample_df.select("vector").toArrow()
    return [
        centre
        for _, rows in _group_by_length(sample)
        for centre in farthest_first(
            _normalize_vectors(rows["vector"]), len(rows) // SAMPLES_PER_CELL
        )
    ]


def _assign_cells(points_df: DataFrame, centres: list[np.ndarray]) -> DataFrame:
    """Add the nearest centre's index as ``cell``, and the ``distance`` to it.

    Vectors whose dimension matches no centre are assigned to a shared fallback cell.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, rows in _group_by_length(batch):
                candidates = np.flatnonzero([len(centre) == dim for centre in centres])
                cell = np.full(len(rows), len(centres))
                distance = np.zeros(len(rows))
                if len(candidates):
                    cosines = (
                        _normalize_vectors(rows["vector"])
                        @ np.array([centres[i] for i in candidates]).T
                    )
                    cell = candidates[cosines.argmax(1)]
                    distance = cosine_to_distance(cosines.max(1))
                with_cell = rows.append_column("cell", pa.array(cell))
                yield with_cell.append_column("distance", pa.array(distance))

    return points_df.mapInArrow(
        assign_batches, f"{points_df.schema.toDDL()}, cell long, distance double"
    )


@dataclass(frozen=True)
class _BlockLayout:
    """Block ID ranges per cell (``bounds``) and a mask of candidate cell pairs (``may_link``)."""

    bounds: np.ndarray
    may_link: np.ndarray

    @classmethod
    def of(
        cls,
        assigned_df: DataFrame,
        centres: list[np.ndarray],
        block_rows: int,
        min_cosine: float,
    ) -> Self:
        block_counts = np.zeros(len(centres) + 1, np.int64)
        radii = np.zeros(len(centres) + 1)
        cell_stats_df = assigned_df.groupBy("cell").agg(count("*"), F.max("distance"))
        for cell, size, radius in cell_stats_df.collect():
            block_counts[cell], radii[cell] = ceil(size / block_rows), radius

        may_link = np.eye(len(block_counts), dtype=bool)
        dims = np.array([len(centre) for centre in centres])
        for dim in np.unique(dims):
            cells = np.flatnonzero(dims == dim)
            matrix = np.array([centres[cell] for cell in cells])
            min_distances = (
                cosine_to_distance(matrix @ matrix.T)
                - radii[cells, None]
                - radii[cells]
            )
            may_link[np.ix_(cells, cells)] = (
                min_distances <= cosine_to_distance(min_cosine) + MARGIN
            )
        return cls(offsets_from_counts(block_counts), may_link | may_link.T)

    def number(self) -> Column:
        """Return each row's block ID, hash-partitioning by ``id`` within its cell."""
        bounds = lit(self.bounds)
        cell = col("cell").cast("int")
        start = get(bounds, cell)
        end = get(bounds, cell + 1)
        return start + pmod(xxhash64("id", "cell"), end - start)

    def partners(self, cell: int) -> np.ndarray:
        """Return the IDs of the blocks that may contain a neighbour of a point in the cell."""
        cells = np.flatnonzero(self.may_link[cell])
        cell_idx, positions = group_positions(np.diff(self.bounds)[cells])
        return self.bounds[cells[cell_idx]] + positions


def _build_trees(assigned_df: DataFrame, layout: _BlockLayout) -> DataFrame:
    """Build one row per block and dimension, with its serialised ``tree`` and ``partners``."""

    def build_tree(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        labels = np.column_stack([rows["id"].to_numpy(), rows["weight"].to_numpy()])
        return pa.table(
            {
                "length": rows["length"][:1],
                "block": rows["block"][:1],
                "partners": [layout.partners(rows["cell"][0].as_py())],
                "tree": [
                    CoverTree.build(
                        _normalize_vectors(rows["vector"]), labels
                    ).to_bytes()
                ],
            }
        )

    return (
        assigned_df.withColumns({"length": F.size("vector"), "block": layout.number()})
        .groupBy("length", "block")
        .applyInArrow(
            build_tree, "length int, block long, partners array<long>, tree binary"
        )
    )


def _traverse_tree_pairs(trees_df: DataFrame, min_cosine: float) -> DataFrame:
    """Return the neighbour count and smallest reachable ID per block pair and matched ``id``."""

    def compare_trees(pair: pa.Table) -> pa.Table:
        return _aggregate_edges(
            [CoverTree.from_bytes(tree.as_py()) for tree in pair["tree"]], min_cosine
        )

    return (
        trees_df.selectExpr("length", "block", "explode(partners) AS partner", "tree")
        .selectExpr(
            "length",
            "least(block, partner) AS a",
            "greatest(block, partner) AS b",
            "tree",
        )
        .groupBy("length", "a", "b")
        .applyInArrow(compare_trees, "id long, neighbours long, anchor long")
    )


def _aggregate_edges(trees: list[CoverTree], min_cosine: float) -> pa.Table:
    """Aggregate matches between two trees, or within one, into neighbour counts and components."""
    ids, weights = np.concatenate([tree.labels for tree in trees]).T
    right_offset = len(ids) - len(trees[-1].labels)
    weight_prefix_sums = offsets_from_counts(weights)
    # Difference arrays: add at a range's start, subtract at its end; cumsum gives per-point values.
    weight_deltas, merge_deltas = np.zeros((2, len(ids) + 1), np.int64)
    roots = np.arange(len(ids))
    for pairs in find_close_node_pairs(trees[0], trees[-1], min_cosine):
        left = pairs.left
        right = pairs.right + right_offset
        # For a single tree, the traversal already emits both directions, as well as self-pairs.
        for src, dst in [(left, right), (right, left)][: len(trees)]:
            weight = weight_prefix_sums[dst[:, 1]] - weight_prefix_sums[dst[:, 0]]
            np.add.at(weight_deltas, src[:, 0], weight)
            np.add.at(weight_deltas, src[:, 1], -weight)
            np.add.at(merge_deltas, src[:, 0] + 1, 1)
            np.add.at(merge_deltas, src[:, 1], -1)
        self_pairs = left[left[:, 0] == right[:, 0]]
        node_idx, positions = group_positions(self_pairs[:, 1] - self_pairs[:, 0])
        self_matches = self_pairs[node_idx, 0] + positions
        weight_deltas[self_matches] -= weights[self_matches]
        weight_deltas[self_matches + 1] += weights[self_matches]
        roots = _union_sets(roots, left[:, 0], right[:, 0])

    merge_idx = np.flatnonzero(np.cumsum(merge_deltas))
    roots = _union_sets(roots, merge_idx, merge_idx - 1)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    neighbour_counts = np.cumsum(weight_deltas)[:-1]
    result = pa.table(
        {"id": ids, "neighbours": neighbour_counts, "anchor": min_ids[roots]}
    )
    return result.filter(neighbour_counts > 0)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each left-right pair using union-find with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
