"""Split texts into overlapping segments so that identical windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash over all substrings a quarter of the window's length.
It depends only on the window's bytes, and adjacent windows usually share the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLOCK_WINDOWS = 2**15
MAX_WINDOW_BYTES = 2**15
_POSITION_MASK = np.uint64(BLOCK_WINDOWS + MAX_WINDOW_BYTES - 1)
# Odd multipliers with well-mixed bits.
_BASE = 0x9E3779B97F4A7C15
_SCRAMBLE = 0xD6E8FEB86659FD93


class Segments(NamedTuple):
    """Runs of ``windows`` windows at offset ``start`` in ``text``. ``recurs`` flags anchors repeated within a run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> Iterator[Segments]:
    """Yield segments of the texts delimited by ``offsets``, with each sliding window in exactly one segment."""
    anchor_bytes = max(window_bytes // 4, 1)
    bounds = np.concatenate([offsets, offsets - window_bytes + 1])
    for pos in range(0, len(data) - window_bytes + 1, BLOCK_WINDOWS):
        hashes = substring_hashes(
            data[pos : pos + BLOCK_WINDOWS + window_bytes - 1], anchor_bytes
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(window_bytes - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])

        is_boundary = np.zeros(len(minimizers), bool)
        is_boundary[0] = is_boundary[
            bounds[(bounds >= pos) & (bounds < pos + len(minimizers))] - pos
        ] = True
        changes = np.flatnonzero(
            is_boundary | np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        )
        anchors = hashes[minimizers[changes] & _POSITION_MASK].view(np.int64)
        run_idx = np.flatnonzero(
            is_boundary[changes] | (anchors != np.roll(anchors, 1))
        )

        starts = pos + changes[run_idx]
        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        counts, recurs = (
            np.diff(starts, append=pos + len(minimizers)),
            np.diff(run_idx, append=len(changes)) > 1,
        )
        valid = starts + window_bytes <= offsets[text_idx + 1]
        yield Segments(
            *[
                arr[valid]
                for arr in (
                    text_idx,
                    starts - offsets[text_idx],
                    counts,
                    anchors[run_idx],
                    recurs,
                )
            ]
        )


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash each ``length``-byte substring to 64 bits. Used only for partitioning, so collisions only affect speed."""
    hashes = data.astype(np.uint64)
    for shift in _doubling_shifts(length):
        hashes = hashes[:-shift] * np.uint64(pow(_BASE, shift, 2**64)) + hashes[shift:]
    return hashes * np.uint64(_SCRAMBLE)


def _doubling_shifts(length: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to ``length`` by doubling. The last merge may overlap."""
    span = 1
    while span < length:
        yield (shift := min(span, length - span))
        span += shift
