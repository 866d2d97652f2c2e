"""Cover trees over L2-normalized vectors, with dual-tree traversal.

Each level splits its parent nodes into balls of half the radius, and a node's centre is also the
centre of its first child (Beygelzimer, Kakade and Langford, ICML 2006). By the triangle inequality,
the distance between two centres and the two covering radii often prove that either all or none of
their point pairs meet the threshold. Only the remaining node pairs are expanded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfspark.llm.arrays import (
    segment_ids,
    concat_ranges,
    run_offsets,
    sorted_distinct,
)
from shelfspark.llm.vectors import chord_distance, cosine_similarities, l2_normalize

# Safety margin for distance bounds, well above any accumulated rounding error.
MARGIN = 1e-6
_ROWS_PER_BATCH = 256


class Level(NamedTuple):
    """A tree level. Node ``i`` holds points ``bounds[i]:bounds[i + 1]``, centre first."""

    bounds: np.ndarray
    radii: np.ndarray


class CloseRanges(NamedTuple):
    """Pairs of ranges in which every left-right pair of points meets the similarity threshold."""

    left_start: np.ndarray
    left_stop: np.ndarray
    right_start: np.ndarray
    right_stop: np.ndarray


class CoverTree:
    """An index for pairs with cosine similarity >= ``threshold``. Point i is row ``order[i]``."""

    def __init__(self, vectors: np.ndarray, threshold: float):
        self.threshold = threshold
        self.order = np.arange(len(vectors))
        self._points = l2_normalize(vectors)
        self.levels = [self._level(np.array([0, len(vectors)]))]
        min_radius = max(float(chord_distance(threshold)) / 4, 1e-3)
        for exponent in range(int(np.log2(2 / min_radius)), -1, -1):
            self.levels.append(self._refined(self.levels[-1], min_radius * 2**exponent))
        self.levels.append(Level(np.arange(len(vectors) + 1), np.zeros(len(vectors))))
        self._vectors = vectors[self.order]

    def _level(self, bounds: np.ndarray) -> Level:
        similarities = np.einsum(
            "ij,ij->i", self._points, self._points[bounds[segment_ids(bounds)]]
        )
        return Level(
            bounds, chord_distance(np.minimum.reduceat(similarities, bounds[:-1]))
        )

    def _refined(self, parent: Level, radius: float) -> Level:
        """Build the next level by splitting nodes over ``radius``, reordering points in place."""
        split_offsets = [parent.bounds]
        for node in np.flatnonzero(parent.radii > radius):
            node_slice = slice(parent.bounds[node], parent.bounds[node + 1])
            centres = _assign_centres(self._points[node_slice], radius)
            by_centre = np.argsort(centres, stable=True)
            self.order[node_slice] = self.order[node_slice][by_centre]
            self._points[node_slice] = self._points[node_slice][by_centre]
            split_offsets.append(node_slice.start + run_offsets(centres[by_centre]))
        return (
            self._level(sorted_distinct(np.concatenate(split_offsets)))
            if len(split_offsets) > 1
            else parent
        )

    def _children(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        parent_bounds = self.levels[depth].bounds
        child_bounds = self.levels[depth + 1].bounds
        return concat_ranges(
            *np.searchsorted(
                child_bounds, [parent_bounds[nodes], parent_bounds[nodes + 1]]
            )
        )

    def close_ranges(self, other: CoverTree) -> Iterator[CloseRanges]:
        """Yield range pairs covering each match between this tree and ``other`` exactly once."""
        max_distance = float(chord_distance(self.threshold))
        root = np.zeros(1, np.int64)
        stack = [(0, root, root)]
        while stack:
            depth, a, b = stack.pop()
            if len(a) > _ROWS_PER_BATCH:
                stack += [(depth, half, b) for half in np.array_split(a, 2)]
                continue
            left = self.levels[depth]
            right = other.levels[depth]
            similarities = (
                self._points[left.bounds[a]] @ other._points[right.bounds[b]].T
            )
            prune_distance = (
                max_distance + left.radii[a].max() + right.radii[b].max() + MARGIN
            )
            rows, columns = np.divmod(
                np.flatnonzero(similarities >= 1 - prune_distance**2 / 2), len(b)
            )
            a, b, distance = (
                a[rows],
                b[columns],
                chord_distance(similarities[rows, columns]),
            )

            radii = left.radii[a] + right.radii[b] + MARGIN
            is_match = distance + radii <= max_distance
            undecided = ~is_match & (distance - radii <= max_distance)
            if depth == len(self.levels) - 1:
                pairs = self._vectors[a[undecided]], other._vectors[b[undecided]]
                is_match[undecided] = cosine_similarities(*pairs) >= self.threshold
            else:
                left_nodes = a[undecided]
                right_nodes = b[undecided]
                for start, stop in pairwise(run_offsets(left_nodes)):
                    children = self._children(depth, left_nodes[start : start + 1])
                    stack.append(
                        (
                            depth + 1,
                            children,
                            other._children(depth, right_nodes[start:stop]),
                        )
                    )
            if is_match.any():
                a, b = a[is_match], b[is_match]
                yield CloseRanges(*left.bounds[[a, a + 1]], *right.bounds[[b, b + 1]])


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Return each point's centre. A point with no earlier centre within ``radius`` becomes one."""
    min_similarity = 1 - radius**2 / 2
    assignments = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:_ROWS_PER_BATCH]
        covers = np.triu(points[candidates] @ points[candidates].T >= min_similarity, 1)
        is_centre = np.ones(len(candidates), bool)
        for row in np.flatnonzero(covers.any(axis=1)):
            if is_centre[row]:
                is_centre &= ~covers[row]
        centres = candidates[is_centre]
        within_radius = points[uncovered] @ points[centres].T >= min_similarity
        within_radius[np.flatnonzero(is_centre)] = np.eye(len(centres), dtype=bool)
        covered = within_radius.any(axis=1)
        assignments[uncovered[covered]] = centres[within_radius[covered].argmax(axis=1)]
        uncovered = uncovered[~covered]
    return assignments
