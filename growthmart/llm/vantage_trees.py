"""Vantage-point trees over 64-bit fingerprints, for finding every pair within a Hamming distance.

Each node has a vantage point and a radius. Points beyond the radius go to the outer branch. By the
triangle inequality, any neighbour of a point within the radius lies within ``radius + max_distance``, so
the inner branch includes all points up to that distance. Every close pair therefore shares at least one
branch, and no cross-branch comparisons are needed.

A large cluster of near-duplicates is so dense that both branches would contain nearly all of it. Such an
oversized leaf is partitioned by bit masks instead: by the pigeonhole principle, a close pair matches on
at least one of ``max_distance + 1`` disjoint masks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from growthmart.llm.batches import find_run_starts

BITS = 64
NUM_VANTAGE_CANDIDATES = 5
LEAF_POINTS = 256
_MAX_PAIRS_PER_BATCH = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class VantageTree(NamedTuple):
    """A vantage-point tree stored as arrays indexed by node id, with the root at 0.

    ``inner`` is the inner child's id, or 0 for a leaf. The outer child's id is ``inner + 1``.
    ``crowded`` maps each oversized leaf to its bit masks and the number of hash buckets per mask.
    """

    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray
    crowded: dict[int, tuple[list[np.uint64], int]]


def build_tree(points: np.ndarray, max_distance: int, leaf_size: int) -> VantageTree:
    """Split distinct points until each leaf has at most ``leaf_size`` points or no split saves comparisons."""
    nodes, oversized_leaves = {}, {}
    for node_id, vantage, radius, inner, members in _iter_nodes(
        points, max_distance, leaf_size
    ):
        nodes[node_id] = vantage, radius, inner
        if not inner and len(members) > leaf_size:
            oversized_leaves[node_id] = (
                _build_bit_masks(points[members], max_distance),
                2 * len(members) // leaf_size,
            )
    vantage, radius, inner = zip(*[nodes[node_id] for node_id in range(len(nodes))])
    return VantageTree(
        np.array(vantage, np.uint64),
        np.array(radius),
        np.array(inner),
        oversized_leaves,
    )


def route_points(
    tree: VantageTree, points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of points and their shard ids. A shard is a leaf, or a hash bucket of an oversized leaf.

    Points in the overlap are routed to both branches, so every close pair shares at least one shard.
    """
    node_ids = np.zeros(len(points), np.int64)
    while len(points):
        inner, is_oversized = tree.inner[node_ids], np.isin(
            node_ids, list(tree.crowded)
        )
        is_regular_leaf = (inner == 0) & ~is_oversized
        yield points[is_regular_leaf], node_ids[is_regular_leaf]
        for leaf in np.unique(node_ids[is_oversized]):
            leaf_points, (bit_masks, num_buckets) = (
                points[node_ids == leaf],
                tree.crowded[leaf],
            )
            for mask_idx, mask in enumerate(bit_masks):
                bucket = (
                    mask_idx * num_buckets
                    + (
                        (leaf_points & mask)
                        * _HASH_MULTIPLIER
                        / 2.0**BITS
                        * num_buckets
                    ).astype(np.int64)
                    % num_buckets
                )
                yield leaf_points, leaf + len(tree.inner) * bucket
        in_inner, in_outer = (
            branch_mask & (inner > 0)
            for branch_mask in _branch_masks(
                points, tree.vantage[node_ids], tree.radius[node_ids], max_distance
            )
        )
        points, node_ids = np.concatenate(
            [points[in_inner], points[in_outer]]
        ), np.concatenate([inner[in_inner], inner[in_outer] + 1])


def find_close_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose points differ in at most ``max_distance`` bits, each at least once."""
    for members in (
        members
        for *_, inner, members in _iter_nodes(points, max_distance, LEAF_POINTS)
        if not inner
    ):
        for left, right in _find_leaf_pairs(points[members], max_distance):
            yield members[left], members[right]


def _iter_nodes(
    points: np.ndarray, max_distance: int, leaf_size: int
) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """Yield each node's id, vantage point, radius, inner child and member indices, depth-first to limit memory use."""
    stack, next_id = [(0, np.arange(len(points)))], 1
    while stack:
        node_id, members = stack.pop()
        if split := len(members) > leaf_size and _find_best_split(
            points[members], max_distance
        ):
            yield node_id, *split, next_id, members
            stack += enumerate(
                [
                    members[branch_mask]
                    for branch_mask in _branch_masks(
                        points[members], *split, max_distance
                    )
                ],
                next_id,
            )
            next_id += 2
        else:
            yield node_id, 0, 0, 0, members


def _branch_masks(
    points: np.ndarray, vantage: ArrayLike, radius: ArrayLike, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(points ^ vantage)
    return distances <= radius + max_distance, distances > radius


def _find_best_split(points: np.ndarray, max_distance: int) -> tuple[int, int] | None:
    """Return the vantage point and radius that minimise candidate pairs, or ``None`` if the reduction is too small."""
    vantages = points[
        np.linspace(0, len(points) - 1, NUM_VANTAGE_CANDIDATES).astype(int)
    ]
    distance_histograms = [
        np.bincount(
            np.bitwise_count(points ^ vantage), minlength=BITS + 1 + max_distance
        )
        for vantage in vantages
    ]
    cumulative_counts = np.cumsum(distance_histograms, axis=1)
    pair_counts = (
        cumulative_counts[:, max_distance:] ** 2
        + (len(points) - cumulative_counts[:, : BITS + 1]) ** 2
    )
    best_idx, radius = np.unravel_index(pair_counts.argmin(), pair_counts.shape)
    return (
        (int(vantages[best_idx]), int(radius))
        if pair_counts[best_idx, radius] < 0.85 * len(points) ** 2
        else None
    )


def _build_bit_masks(points: np.ndarray, max_distance: int) -> list[np.uint64]:
    """Build ``max_distance + 1`` disjoint masks, assigning bits round-robin in order of decreasing variance."""
    bits = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
    bits_by_variance = bits[
        np.argsort(
            [abs(2 * np.count_nonzero(points & bit) - len(points)) for bit in bits]
        )
    ]
    return [
        np.bitwise_or.reduce(bits_by_variance[mask_idx :: max_distance + 1])
        for mask_idx in range(max_distance + 1)
    ]


def _find_leaf_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if len(points) ** 2 > _MAX_PAIRS_PER_BATCH:
        groups = [
            group
            for mask in _build_bit_masks(points, max_distance)
            for group in _group_duplicate_indices(points & mask)
        ]
        if 2 * sum(len(group) ** 2 for group in groups) < len(points) ** 2:
            for group in groups:
                yield from (
                    (group[left], group[right])
                    for left, right in find_close_pairs(points[group], max_distance)
                )
            return
    batch_size = _MAX_PAIRS_PER_BATCH // (len(points) + 1) + 1
    for start in range(0, len(points), batch_size):
        left, right = np.nonzero(
            np.bitwise_count(points[start : start + batch_size, None] ^ points[start:])
            <= max_distance
        )
        yield start + left[left < right], start + right[left < right]


def _group_duplicate_indices(values: np.ndarray) -> list[np.ndarray]:
    """Return an array of indices for each value that occurs more than once."""
    order = np.argsort(values, kind="stable")
    return [
        group
        for group in np.split(order, find_run_starts(values[order]))
        if len(group) > 1
    ]
