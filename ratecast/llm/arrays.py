"""NumPy and Arrow building blocks for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The golden-ratio and finalizer multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers in which every bit depends on all the others."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range ``[start, start + length)``, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """True at the first row and wherever a row differs from the one before in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def slices_by_weight(bounds: np.ndarray, weight: int) -> Iterator[slice]:
    """Cut items, given by their cumulative weights, into slices that exceed ``weight`` by less than one item."""
    firsts = np.flatnonzero(is_run_start(bounds[:-1] // weight)).tolist()
    return (slice(first, end) for first, end in pairwise([*firsts, len(bounds) - 1]))


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and each value's bounds in them."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a list array without nulls, and each list's bounds in them."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``flat_values``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def text_slices(texts: pa.Array, n_bytes: int = 2**20) -> Iterator[slice]:
    """Slices of whole texts of about ``n_bytes``, which bounds the size of a task's working arrays."""
    return slices_by_weight(flatten_binary_array(texts)[1], n_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``n_bytes`` in their ``text`` column."""
    for batch in batches:
        for rows in text_slices(batch["text"], n_bytes):
            yield batch[rows]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut rows that are sorted by numeric ``keys`` so that no group spans two batches.

    Each batch comes with the bounds of its groups. This handles many small groups in one call, which a
    grouped UDF cannot.
    """
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        firsts = np.flatnonzero(is_run_start(*(rows[key].to_numpy() for key in keys)))
        if len(firsts) > 1:
            yield rows[: firsts[-1]], firsts
        unfinished = [rows[firsts[-1] :]]
    for rows in unfinished:
        yield rows, np.array([0, len(rows)])
