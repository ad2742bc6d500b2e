"""Shingle sets, b-bit MinHash signatures, and multi-index hashing for Hamming distance search."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    mix64,
)
from ratecast.llm.words import Words, ngram_hashes


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash signature settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``percent``.
    A signature has ``chunks`` chunks of ``chunk_length`` MinHash values, each truncated to 16 bits. If two
    signatures differ in at most ``max_distance`` values, then by the pigeonhole principle some chunk differs
    in at most ``chunk_errors``. Indexing each chunk once per combination of that many masked positions
    therefore finds all such pairs.

    With the defaults, a pair at exactly 75% differs in 30 of 120 values on average and exceeds the
    maximum distance of 47 with probability 0.0002. At 80%, the probability is below one in a million.
    """

    shingle_words: int = 5
    percent: int = 75
    chunks: int = 24
    chunk_length: int = 5
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.chunk_errors < self.chunk_length
            or self.shingle_words < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Impossible settings: {self}")
        mismatch_prob = 1 - self.percent / 100
        mean_distance = self.signature_length * mismatch_prob
        if (
            mean_distance + 3 * (mean_distance * (1 - mismatch_prob)) ** 0.5
            > self.max_distance
        ):
            raise ValueError(
                f"The index would miss pairs at {self.percent}%: use shorter chunks or more errors"
            )

    @property
    def signature_length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def is_enough(
        self, n_shared: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of the given sizes with ``n_shared`` common shingles meet the Jaccard threshold."""
        return 100 * n_shared >= self.percent * (size + other_size - n_shared)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, along with the offsets of the sets.

        Only ASCII letters are lowercased. A text shorter than a shingle yields one shingle of all its words.
        """
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes(self.seed)
        n_words = np.diff(words.bounds)
        shingle_size = self.shingle_words
        shingle_hashes = np.concatenate(
            [ngram_hashes(word_hashes, shingle_size), np.zeros(shingle_size, np.uint64)]
        )
        for text_idx in np.flatnonzero((n_words > 0) & (n_words < shingle_size)):
            start, end = words.bounds[text_idx : text_idx + 2]
            shingle_hashes[start] = ngram_hashes(word_hashes[start:end], end - start)[0]

        counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
        shingles = shingle_hashes[concat_ranges(words.bounds[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = is_run_start(shingles)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return (
            shingles[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of 16-bit MinHash values per set. Empty sets get all zeros."""
        is_nonempty = np.diff(offsets) > 0
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][is_nonempty]
        multipliers = (
            mix64(np.arange(1, self.signature_length + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        signatures = np.zeros((len(is_nonempty), self.signature_length), np.uint16)
        signatures[is_nonempty] = mix64(min_hashes.astype(np.uint64))
        return signatures

    def index_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of index keys per signature. Signatures within ``max_distance`` share at least one key."""
        position_subsets = list(
            combinations(
                range(self.chunk_length), self.chunk_length - self.chunk_errors
            )
        )
        key_positions = np.concatenate(
            [
                np.add(position_subsets, chunk * self.chunk_length)
                for chunk in range(self.chunks)
            ]
        )
        keys = np.arange(1, len(key_positions) + 1, dtype=np.uint64)
        for positions in key_positions.T:
            keys = keys * GOLDEN_GAMMA + signatures[:, positions]
        return keys.astype(np.int64)

    def within_distance(self, signatures: np.ndarray) -> np.ndarray:
        """Return a square boolean matrix marking signature pairs within Hamming distance ``max_distance``."""
        # Use a position-major layout so that mismatches are summed over contiguous rows of bytes.
        by_position = np.ascontiguousarray(signatures.T)
        distance_dtype = np.min_scalar_type(self.signature_length)
        block_size = max(2**19 // signatures.size, 1)
        blocks = (
            by_position[:, start : start + block_size, None]
            for start in range(0, len(signatures), block_size)
        )
        distances = [
            (block != by_position[:, None])
            .view(np.uint8)
            .sum(axis=0, dtype=distance_dtype)
            for block in blocks
        ]
        return np.concatenate(distances) <= self.max_distance
