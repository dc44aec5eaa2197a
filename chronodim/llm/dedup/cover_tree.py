"""Cover trees over a block of unit vectors, and dual-tree traversal.

For unit vectors, a cosine similarity of at least ``c`` is a distance of at most ``sqrt(2 - 2c)``,
so the triangle inequality bounds all pairwise distances between two nodes using only their centres
and covering radii.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from chronodim.llm.batches import group_positions

# Radii of the levels below the root. They are followed by a leaf level of single points.
RADII = tuple(2.0**-level for level in range(7))
# Nodes are compared in matrices of at most this many rows and columns.
TILE = 512
# Safety margin on distance bounds, chosen to be far larger than any rounding error.
MARGIN = 1e-6


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class Level:
    """One tree level. Node ``i`` holds points ``bounds[i]:bounds[i + 1]``, centred on the first."""

    bounds: np.ndarray
    radii: np.ndarray

    @classmethod
    def measured(cls, points: np.ndarray, bounds: np.ndarray) -> Self:
        """Build a level, computing each node's covering radius from its points."""
        centre_idx = np.repeat(bounds[:-1], np.diff(bounds))
        non_centres = np.flatnonzero(centre_idx != np.arange(len(points)))
        distances = np.zeros(len(points))
        distances[non_centres] = np.linalg.norm(
            points[non_centres] - points[centre_idx[non_centres]], axis=1
        )
        return cls(bounds, np.maximum.reduceat(distances, bounds[:-1]))


@dataclass(frozen=True)
class CoverTree:
    """Cover tree with ``points`` and ``labels`` ordered so that each node is a contiguous range.

    On each level a node's points lie within that level's radius of its centre, sibling centres lie
    further apart than that, and every centre is also a centre on all levels below.
    """

    points: np.ndarray
    labels: np.ndarray
    levels: list[Level]

    @classmethod
    def build(cls, points: np.ndarray, labels: np.ndarray) -> Self:
        points, labels = points.copy(), labels.copy()
        levels = [Level.measured(points, np.array([0, len(points)]))]
        for radius in RADII:
            parent_level = levels[-1]
            bounds = [parent_level.bounds]
            for node in np.flatnonzero(parent_level.radii > radius):
                span = slice(*parent_level.bounds[node : node + 2])
                assignments = _assign_centres(points[span], radius)
                order = np.argsort(assignments, kind="stable")
                points[span], labels[span] = points[span][order], labels[span][order]
                bounds.append(
                    span.start + 1 + np.flatnonzero(np.diff(assignments[order]))
                )
            levels.append(Level.measured(points, np.unique(np.concatenate(bounds))))
        levels.append(Level.measured(points, np.arange(len(points) + 1)))
        return cls(points, labels, levels)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer, self.points, self.labels, *(level.bounds for level in self.levels)
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        points, labels, *bounds = np.load(io.BytesIO(data)).values()
        return cls(points, labels, [Level.measured(points, level) for level in bounds])

    def children(
        self, depth: int, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield tiles of the nodes' children, each with its parents' indices in ``nodes``.

        Zero-radius children are tiled separately, since comparing them only requires a cosine.
        """
        parent_level, child_level = self.levels[depth : depth + 2]
        first_child = np.searchsorted(child_level.bounds, parent_level.bounds[nodes])
        parent_idx, positions = group_positions(
            np.searchsorted(child_level.bounds, parent_level.bounds[nodes + 1])
            - first_child
        )
        child_idx = first_child[parent_idx] + positions
        is_point = child_level.radii[child_idx] == 0
        for group in (np.flatnonzero(is_point), np.flatnonzero(~is_point)):
            for start in range(0, len(group), TILE):
                tile = group[start : start + TILE]
                yield child_idx[tile], parent_idx[tile]


@dataclass(frozen=True)
class CloseNodePairs:
    """Node pairs, as rows of (start, end), where every left point matches every right point."""

    left: np.ndarray
    right: np.ndarray


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[CloseNodePairs]:
    """Find node pairs covering each left-right point pair that meets ``min_cosine`` exactly once.

    Both trees are traversed together. A node pair is pruned if its distance lower bound exceeds
    the threshold, and emitted without descending further if its upper bound is within it.
    """
    max_distance = cosine_to_distance(min_cosine)

    def visit(
        depth: int, rows: np.ndarray, columns: np.ndarray, is_candidate: np.ndarray
    ):
        left_level = left.levels[depth]
        right_level = right.levels[depth]
        cosines = (
            left.points[left_level.bounds[rows]]
            @ right.points[right_level.bounds[columns]].T
        )
        are_points = not (
            left_level.radii[rows].any() or right_level.radii[columns].any()
        )
        if are_points:
            is_match = is_candidate & (cosines >= min_cosine)
        else:
            distances = cosine_to_distance(cosines)
            slack = left_level.radii[rows, None] + (right_level.radii[columns] + MARGIN)
            is_match = is_candidate & (distances + slack <= max_distance)
            is_candidate = (
                is_candidate & ~is_match & (distances - slack <= max_distance)
            )
        if is_match.any():
            row, column = np.nonzero(is_match)
            endpoints = np.arange(2)
            yield CloseNodePairs(
                left_level.bounds[rows[row, None] + endpoints],
                right_level.bounds[columns[column, None] + endpoints],
            )
        if are_points:
            return
        candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
        for row_tile, row_parents in left.children(depth, rows[candidate_rows]):
            parent_mask = is_candidate[candidate_rows[row_parents]]
            candidate_columns = np.flatnonzero(parent_mask.any(axis=0))
            for column_tile, column_parents in right.children(
                depth, columns[candidate_columns]
            ):
                tile_mask = parent_mask.take(candidate_columns[column_parents], axis=1)
                yield from visit(depth + 1, row_tile, column_tile, tile_mask)

    root = np.zeros(1, np.int64)
    return visit(0, root, root, np.ones((1, 1), bool))


def farthest_first(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Select at least one and up to ``max_centres`` points by farthest-first traversal.

    They cover all points within some radius and lie at least that far apart, like the centres of
    one level of a cover tree.
    """
    selected = [0]
    max_cosines = points @ points[0]
    while len(selected) < max_centres and max_cosines.min() < 1 - MARGIN:
        selected.append(int(max_cosines.argmin()))
        max_cosines = np.maximum(max_cosines, points @ points[selected[-1]])
    return points[selected]


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to an earlier centre within ``radius``, or make it a new centre."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    centres = assignments[:1].copy()
    for start in range(1, len(points), TILE):
        tile = np.arange(start, min(start + TILE, len(points)))
        for centre_tile in np.split(centres, range(TILE, len(centres), TILE)):
            in_radius = points[tile] @ points[centre_tile].T >= min_cosine
            is_covered = in_radius.any(axis=1)
            assignments[tile[is_covered]] = centre_tile[
                in_radius[is_covered].argmax(axis=1)
            ]
            tile = tile[~is_covered]
        in_radius = np.triu(points[tile] @ points[tile].T >= min_cosine, 1)
        for row in np.flatnonzero(in_radius.any(axis=1)):
            if assignments[tile[row]] == tile[row]:
                assignments[tile[in_radius[row]]] = tile[row]
        centres = np.append(centres, tile[assignments[tile] == tile])
    return assignments
