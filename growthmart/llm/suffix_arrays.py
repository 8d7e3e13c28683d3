"""Build suffix and longest common prefix (LCP) arrays for a byte shard, and merge sorted runs across shards."""

from __future__ import annotations

import numpy as np

# Two ranks and a position must fit in one 64-bit sort key.
MAX_BYTES = 2**21 - 1
_COMPARE_CHUNK_BYTES = 32


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are first ranked by the longest prefix that fits in a sort key. Each pass then sorts only the
    tied suffixes, by the rank of the suffix ``depth`` bytes ahead, which doubles the depth.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes, not {size}")
    bits = size.bit_length()
    keys, depth = _pack_prefix_keys(data, 63 - bits)
    suffix_array = np.empty(size, np.int64)
    rank_by_suffix = np.zeros(size + 1, np.int64)
    positions = suffixes = np.arange(size)
    while len(positions):
        packed = np.sort(keys << bits | suffixes)
        keys = packed >> bits
        suffixes = packed & (2**bits - 1)
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks = np.maximum.accumulate(positions * is_group_start[:-1]) + 1
        suffix_array[positions], rank_by_suffix[suffixes] = suffixes, ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = ranks[tied] << bits | rank_by_suffix[np.minimum(suffixes + depth, size)]
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``limit`` bytes.

    Follows Kasai et al. (2001): in text order, the LCP drops by at most one between suffixes, so comparison
    resumes from there. The scan is vectorised across chunks of the text and compares 8 bytes at a time.
    """
    size = len(data)
    words = np.ndarray(
        size + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    ).copy()
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.empty(size, np.int64)
    match_lengths = np.zeros(size // _COMPARE_CHUNK_BYTES + 1, np.int64)
    for step in range(_COMPARE_CHUNK_BYTES):
        starts = np.arange(step, size, _COMPARE_CHUNK_BYTES)
        prev_starts = predecessors[step::_COMPARE_CHUNK_BYTES].copy()
        max_lengths = np.minimum(size - np.maximum(starts, prev_starts), limit)
        match_lengths = np.clip(match_lengths[: len(starts)] - 1, 0, max_lengths)
        active = np.flatnonzero(match_lengths < max_lengths)
        while len(active):
            offsets = match_lengths[active]
            diff_bits = (
                words[starts[active] + offsets] ^ words[prev_starts[active] + offsets]
            )
            offsets += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            match_lengths[active] = offsets
            active = active[(diff_bits == 0) & (offsets < max_lengths[active])]
        lcp[step::_COMPARE_CHUNK_BYTES] = match_lengths = np.minimum(
            match_lengths, max_lengths
        )
    return lcp[suffix_array]


def merge_runs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two ascending runs of distinct strings by binary search.

    Returns two index arrays into the concatenation of ``left`` and ``right``: the deduplicated merged run,
    which keeps the ``left`` copy of each duplicate, and all entries whose string appears in both runs.
    """
    insert_positions = np.searchsorted(left, right)
    is_duplicate = left[np.minimum(insert_positions, len(left) - 1)] == right
    merged = np.insert(
        np.arange(len(left)),
        insert_positions[~is_duplicate],
        len(left) + np.flatnonzero(~is_duplicate),
    )
    return merged, np.concatenate(
        [insert_positions[is_duplicate], len(left) + np.flatnonzero(is_duplicate)]
    )


def _pack_prefix_keys(data: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Return each suffix's prefix packed into an integer, and the prefix length. End of text sorts first."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    depth = key_bits // symbol_bits
    symbols = np.concatenate([codes[data], np.zeros(depth, np.int64)])
    keys = np.zeros(len(data), np.int64)
    for step in range(depth):
        keys <<= symbol_bits
        keys |= symbols[step : step + len(data)]
    return keys, depth
