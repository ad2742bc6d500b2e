"""Minimal perfect hashing of 64-bit keys using the hash-and-displace algorithm.

Keys are hashed into buckets of about two. Each bucket stores a pilot (a hash seed) that maps its keys to
collision-free slots, so ``n`` keys fill exactly the slots 0 to ``n - 1`` and a lookup reads a single pilot.
"""

from __future__ import annotations

import numpy as np

from ratecast.llm.arrays import GOLDEN_GAMMA, mix64


def build_pilots(keys: np.ndarray) -> np.ndarray:
    """Build the pilot table for distinct keys. Single-key buckets store the bitwise complement of their slot instead."""
    n_buckets = len(keys) // 2 + 1
    buckets = compute_buckets(keys, n_buckets)
    order = np.argsort(buckets, kind="stable")
    keys, buckets = keys[order], buckets[order]
    bucket_sizes = np.bincount(buckets, minlength=n_buckets)[buckets]
    pilots = np.zeros(n_buckets, np.int32)
    is_occupied = np.zeros(len(keys), bool)

    # Place large buckets first, while most slots are free. The search is vectorized over buckets of equal size.
    for size in range(bucket_sizes.max(initial=0), 1, -1):
        pending_keys = keys[bucket_sizes == size].reshape(-1, size)
        pending_buckets = buckets[bucket_sizes == size][::size]
        while len(pending_buckets):
            slots = compute_slots(
                pending_keys, pilots[pending_buckets, None], len(keys)
            )
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            is_collision_free = (
                ~is_occupied[slots] & (slot_counts[inverse].reshape(slots.shape) == 1)
            ).all(axis=1)
            is_occupied[slots[is_collision_free]] = True
            pending_keys = pending_keys[~is_collision_free]
            pending_buckets = pending_buckets[~is_collision_free]
            pilots[pending_buckets] += 1
    pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)
    return pilots


def compute_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (_hash(keys, -1) % np.uint64(n_buckets)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_slots: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. An unknown key maps to some other key's slot."""
    return np.where(
        pilots < 0, ~pilots, (_hash(keys, pilots) % np.uint64(n_slots)).astype(np.int64)
    )


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return a 32-bit fingerprint to store in each key's slot, so that lookups can detect unknown keys."""
    return _hash(keys, -2).astype(np.uint32)


def _hash(keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    return mix64(
        mix64(keys.astype(np.uint64))
        + np.atleast_1d(seeds).astype(np.uint64) * GOLDEN_GAMMA
    )
