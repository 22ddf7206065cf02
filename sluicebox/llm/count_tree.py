"""An R-tree over count vectors that gives an upper bound on set overlap (Zhang et al., 2017).

Tokens are hashed into groups, and each set is represented as a point whose coordinates are its token counts per
group. The overlap of two sets is at most the sum of their element-wise minima. The same sum over the upper corners
of two bounding boxes is an upper bound for every pair of points they contain.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from sluicebox.llm.arrays import offsets_to_parent_indices

NUM_TOKEN_GROUPS = 256
_LEAF_SIZE = 16
_FAN_OUT = 4


class TreeNode(NamedTuple):
    """An R-tree node: its point indices, their maximum count per dimension, and the range of their set sizes."""

    points: np.ndarray
    upper_corner: np.ndarray
    smallest: int
    largest: int
    children: tuple


def count_vectors(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    flat_indices = offsets_to_parent_indices(offsets) * NUM_TOKEN_GROUPS + (
        tokens % NUM_TOKEN_GROUPS
    ).astype(np.int64)
    return (
        np.bincount(flat_indices, minlength=(len(offsets) - 1) * NUM_TOKEN_GROUPS)
        .reshape(-1, NUM_TOKEN_GROUPS)
        .astype(np.int32)
    )


def build_tree(vectors: np.ndarray, points: np.ndarray) -> TreeNode:
    """Bulk-load the tree top-down, splitting each node along its widest dimension."""
    node_vectors = vectors[points]
    sizes, children = node_vectors.sum(axis=1), ()
    if len(points) > _LEAF_SIZE:
        sorted_points = points[
            np.lexsort((sizes, node_vectors[:, np.ptp(node_vectors, axis=0).argmax()]))
        ]
        children = tuple(
            build_tree(vectors, part)
            for part in np.array_split(sorted_points, _FAN_OUT)
        )
    return TreeNode(
        points, node_vectors.max(axis=0), sizes.min(), sizes.max(), children
    )


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether two sets with the given overlap and sum of sizes have Jaccard similarity >= `threshold`."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def find_candidate_pairs(
    vectors: np.ndarray, left: TreeNode, right: TreeNode, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each point in `left` with the higher-indexed points in `right` that the overlap bound cannot prune."""
    sizes = vectors.sum(axis=1)
    for leaf in _collect_leaves(left):
        leaf_candidates = np.concatenate(
            [leaf.points[:0], *_search_tree(right, leaf, threshold)]
        )
        for point in leaf.points.tolist():
            later_points = leaf_candidates[leaf_candidates > point]
            max_overlap = (
                np.minimum(vectors[later_points], vectors[point])
                .sum(axis=1, dtype=np.int32)
                .astype(np.int64)
            )
            candidates = later_points[
                meets_jaccard_threshold(
                    max_overlap, sizes[later_points] + sizes[point], threshold
                )
            ]
            if len(candidates):
                yield point, candidates


def _collect_leaves(node: TreeNode) -> list[TreeNode]:
    return [leaf for child in node.children for leaf in _collect_leaves(child)] or [
        node
    ]


def _search_tree(
    node: TreeNode, query: TreeNode, threshold: Fraction
) -> Iterator[np.ndarray]:
    max_overlap = min(
        np.minimum(node.upper_corner, query.upper_corner).sum(),
        node.largest,
        query.largest,
    )
    if meets_jaccard_threshold(max_overlap, node.smallest + query.smallest, threshold):
        if not node.children:
            yield node.points
        for child in node.children:
            yield from _search_tree(child, query, threshold)
