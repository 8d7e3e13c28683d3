"""Apply byte-pair encoding (BPE) merges using segment trees.

A word's symbols are stored in the slots of a linked list. Leaf ``i`` of its tree packs the rank of the pair
starting at slot ``i`` together with ``i`` itself, and each internal node holds the minimum of its children.
The root is therefore the leftmost pair with the lowest rank. Merging it updates three leaves, each in
O(height) time, and a word is fully merged when its root holds no rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from growthmart.llm.batches import sizes_to_offsets, concat_ranges

# Sentinel for padding after a word and for slots freed by a merge. It is never part of a mergeable pair.
EMPTY_SLOT = 2**31 - 1
NO_RANK = 2**30
_SLOT_BITS = 32
_SLOT_MASK = 2**_SLOT_BITS - 1
_DONE = NO_RANK << _SLOT_BITS

# For batches with fewer words than this, plain Python is faster than vectorized operations.
_MIN_VECTORIZED_WORDS = 16
_SLOTS_PER_BATCH = 2**17


class MergeTable:
    """Lookup table for a vocabulary's ``(left id, right id, merged id)`` merges, given in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, self.merged = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = left << 32 | right
        order = np.argsort(pairs, kind="stable")
        self._pairs = np.concatenate([[-1], pairs[order]])
        self._ranks = np.concatenate([[NO_RANK], order])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `NO_RANK` for pairs with no merge rule."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs, side="right") - 1
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_RANK)

    def rank(self, left: int, right: int) -> int:
        """Return the rank of a single pair, or `NO_RANK` if it has no merge rule."""
        return self._rank_by_pair.get(left << 32 | right, NO_RANK)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to each word ``symbols[offsets[i]:offsets[i + 1]]`` and return the tokens and their offsets."""
    merged = symbols.astype(np.int64)
    sizes = np.diff(offsets)
    heights = np.frexp(sizes)[1]
    for height in np.unique(heights[sizes > 1]).tolist():
        word_idx = np.flatnonzero(heights == height)
        num_batches = min(
            (len(word_idx) << height) // _SLOTS_PER_BATCH + 1, len(word_idx)
        )
        for batch in np.array_split(word_idx, num_batches):
            symbol_idx = concat_ranges(offsets[batch], sizes[batch])
            slot_idx = concat_ranges(np.arange(len(batch)) << height, sizes[batch])
            slots = np.full(len(batch) << height, EMPTY_SLOT)
            slots[slot_idx] = merged[symbol_idx]
            merge_fn = (
                _merge_vectorized
                if len(batch) >= _MIN_VECTORIZED_WORDS
                else _merge_sequential
            )
            merged[symbol_idx] = merge_fn(
                slots, _build_trees(slots, height, table), table
            )[slot_idx]
    is_occupied = merged != EMPTY_SLOT
    return merged[is_occupied], sizes_to_offsets(is_occupied)[offsets]


def _build_trees(slots: np.ndarray, height: int, table: MergeTable) -> list[np.ndarray]:
    """Build segment trees for words of ``2**height`` slots each, as one array per level from leaves to roots."""
    pair_starts = np.flatnonzero(slots[1:] != EMPTY_SLOT)
    levels = [np.full(len(slots), _DONE)]
    levels[0][pair_starts] = (
        table.ranks(slots[pair_starts], slots[pair_starts + 1]) << _SLOT_BITS
        | pair_starts
    )
    for _ in range(height):
        levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
    return levels


def _merge_vectorized(
    slots: np.ndarray, levels: list[np.ndarray], table: MergeTable
) -> np.ndarray:
    """Merge a batch of words, applying the next merge to every unfinished word on each pass."""
    next_slot, prev_slot = (np.roll(np.arange(len(slots)), shift) for shift in (-1, 1))
    while len(best := levels[-1][levels[-1] < _DONE]):
        left = best & _SLOT_MASK
        predecessor = prev_slot[left]
        right = next_slot[left]
        successor = next_slot[right]
        slots[left], slots[right] = table.merged[best >> _SLOT_BITS], EMPTY_SLOT
        next_slot[left], prev_slot[successor] = successor, left

        pair_starts = np.concatenate([predecessor, left])
        levels[0][pair_starts] = (
            table.ranks(slots[pair_starts], slots[next_slot[pair_starts]]) << _SLOT_BITS
            | pair_starts
        )
        levels[0][right] = _DONE
        nodes = np.concatenate([pair_starts, right])
        for child_level, parent_level in zip(levels, levels[1:]):
            child_min = np.minimum(child_level[nodes], child_level[nodes ^ 1])
            nodes >>= 1
            parent_level[nodes] = child_min
    return slots


def _merge_sequential(
    symbols: np.ndarray, trees: list[np.ndarray], table: MergeTable
) -> np.ndarray:
    """Apply merges one at a time. Used for small batches, whose words may be very long."""
    slots = memoryview(symbols)
    levels = list(map(memoryview, trees))
    next_slot, prev_slot = (
        memoryview(np.roll(np.arange(len(slots)), shift)) for shift in (-1, 1)
    )
    level_pairs = list(zip(levels, levels[1:]))

    def update(node: int) -> None:
        levels[0][node] = (
            table.rank(slots[node], slots[next_slot[node]]) << _SLOT_BITS | node
        )
        for child_level, parent_level in level_pairs:
            child_min = min(child_level[node], child_level[node ^ 1])
            node >>= 1
            if parent_level[node] == child_min:
                break
            parent_level[node] = child_min

    for word_idx in range(len(levels[-1])):
        while (best := levels[-1][word_idx]) < _DONE:
            left = best & _SLOT_MASK
            right = next_slot[left]
            successor = next_slot[right]
            slots[left], slots[right] = (
                int(table.merged[best >> _SLOT_BITS]),
                EMPTY_SLOT,
            )
            next_slot[left], prev_slot[successor] = successor, left
            for changed_slot in (right, prev_slot[left], left):
                update(changed_slot)
    return symbols
