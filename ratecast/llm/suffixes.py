"""Find duplicate byte windows by bucketing on anchors (minimizers) and verifying matches with suffix sorting."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ratecast.llm.arrays import GOLDEN_GAMMA, is_run_start, mix64

ANCHOR_BYTES = 32

# Two bucket pointers and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SORTED_BYTES = 2**_POSITION_BITS

_INITIAL_SORT_DEPTH = 5
_STRIPE_SIZE = 2**15


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are offsets into the concatenated texts."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    bucket: np.ndarray


def segment_by_anchor(data: np.ndarray, offsets: np.ndarray, window: int) -> Segments:
    """Assign every window that lies within one text to exactly one segment.

    A window's anchor is its leftmost minimum-hash q-gram, and that hash is its bucket key. The anchor
    depends only on the window's bytes, so identical windows share a bucket regardless of position.
    """
    n_windows = len(data) - window + 1
    if n_windows < 1:
        return Segments(*np.empty((5, 0), np.int64))
    stripes = [
        _find_anchor_runs(data, stripe_start, window)
        for stripe_start in range(0, n_windows, _STRIPE_SIZE)
    ]
    start, anchor, bucket = map(np.concatenate, zip(*stripes))
    is_new_anchor = is_run_start(anchor)
    start, anchor, bucket = (
        start[is_new_anchor],
        anchor[is_new_anchor],
        bucket[is_new_anchor],
    )

    text_index = np.searchsorted(offsets, anchor, side="right") - 1
    end = np.minimum(
        np.append(start[1:], n_windows) - 1 + window, offsets[text_index + 1]
    )
    start = np.maximum(start, offsets[text_index])
    has_window = end - start >= window
    return Segments(
        *(column[has_window] for column in (text_index, start, end, anchor, bucket))
    )


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the start offsets of windows that occur more than once in the segments, in suffix-array order.

    Uses bucket-pointer refinement. Suffixes are first sorted into buckets by their leading q-gram,
    and each position points to the start of its bucket. Sorting a bucket by the pointers at a later
    offset then splits it as if that many more bytes had been compared. Each round reuses the previous
    round's pointers, so the depth doubles. A suffix is pruned once its bucket is a singleton or it would
    extend past the end of its segment. Its pointer is still read afterwards, so pointers index the full
    suffix array rather than the active suffixes: each bucket is split within its own range.
    """
    if len(data) > MAX_SORTED_BYTES:
        raise ValueError(f"At most {MAX_SORTED_BYTES} bytes can be sorted at once")
    suffixes = np.arange(len(data))
    suffix_lengths = (np.repeat(offsets[1:], np.diff(offsets)) - suffixes).astype(
        np.int32
    )
    pointers = np.zeros(len(data), np.int32)
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    keys = (
        _sliding_word_view(padded, ">u8") >> np.uint64(64 - 8 * _INITIAL_SORT_DEPTH)
    ).view(np.int64)
    depth = _INITIAL_SORT_DEPTH
    while True:
        keys = np.sort(keys << _POSITION_BITS | suffixes)
        suffixes = keys & (MAX_SORTED_BYTES - 1)
        is_bucket_start = is_run_start(keys >> _POSITION_BITS)
        in_shared_bucket = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        if depth == window:
            return suffixes[in_shared_bucket]
        parent_buckets = pointers[suffixes]
        buckets = (
            parent_buckets
            + _run_start_indices(is_bucket_start)
            - _run_start_indices(is_run_start(parent_buckets))
        )
        pointers[suffixes] = buckets
        step = min(depth, window - depth)
        depth += step
        active_indices = np.flatnonzero(
            in_shared_bucket & (suffix_lengths[suffixes] >= depth)
        )
        suffixes = suffixes[active_indices]
        keys = buckets[active_indices] << _POSITION_BITS | pointers[suffixes + step]


def _run_start_indices(run_start_mask: np.ndarray) -> np.ndarray:
    """Return the start index of the run containing each row."""
    return np.maximum.accumulate(np.arange(len(run_start_mask)) * run_start_mask)


def _find_anchor_runs(
    data: np.ndarray, stripe_start: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, anchor position and anchor hash of each run in one cache-sized stripe of windows."""
    hashes = mix64(
        _sliding_word_view(
            data[stripe_start : stripe_start + _STRIPE_SIZE + window - 1], "<u8"
        ).copy()
    )
    hashes = hashes[:-8] * GOLDEN_GAMMA + hashes[8:]
    hashes = (hashes[:-16] ^ hashes[:-16] >> np.uint64(32)) * GOLDEN_GAMMA + hashes[16:]

    minimizers = hashes & ~np.uint64(2**32 - 1) | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_covered = 1
    qgrams_per_window = window - ANCHOR_BYTES + 1
    while n_covered < qgrams_per_window:
        step = min(n_covered, qgrams_per_window - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    starts = np.flatnonzero(is_run_start(minimizers))
    anchors = minimizers[starts].astype(np.uint32).astype(np.int64)
    return stripe_start + starts, stripe_start + anchors, hashes[anchors].view(np.int64)


def _sliding_word_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-copy view of the 64-bit word starting at each byte offset."""
    return np.ndarray(len(data) - 7, dtype, data, strides=1)
