"""Approximate search for passages within a small word-level edit distance of indexed items.

Text windows and items are embedded with the Chakraborty, Goldenberg and Koucký (CGK) random walk,
which maps sequences with a small edit distance to vectors with a small Hamming distance. Sampling a few
coordinates gives a locality-sensitive hash (LSH) key, and repeating this reaches the target recall. Every
candidate is then verified by exact edit distance, so there are no false positives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from ratecast.llm.words import Words, ngram_hashes

# Items share a window size if their length is within this ratio of the shortest item in the size class.
_SIZE_RATIO = 1.15

_SCREENING_NGRAMS = (2, 3)
_N_SAMPLED_COORDINATES = 3
_N_TRIALS = 1000
_KEYS_PER_BATCH = 2**16


@dataclass(frozen=True)
class EditTolerance:
    """Match thresholds and target recall for the search.

    Words are lowercased and stripped of punctuation before comparison. A passage matches if its edit
    distance to the item (word insertions, deletions and substitutions) is at most ``edit_percent`` of the
    item's word count, capped at ``max_edits``. Exact matches are always found. Passages with the maximum
    number of edits at random positions are found with probability at least ``recall``. Items shorter than
    ``min_words`` words are ignored because they would match by chance.
    """

    edit_percent: int = 20
    max_edits: int = 16
    min_words: int = 5
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.edit_percent <= 30
            and self.max_edits >= 0
            and self.min_words >= 2
            and 0 < self.recall < 1
        ):
            raise ValueError(
                f"Needs 0 to 30 percent of edits, items of 2 words or more and a recall below 1: {self}"
            )

    def edits_for(self, n_words: int) -> int:
        return min(n_words * self.edit_percent // 100, self.max_edits)


class CGKEmbeddings(NamedTuple):
    """Independent CGK embeddings, one per row, with a mask of the coordinates sampled from each."""

    coins: np.ndarray
    is_sampled: np.ndarray

    @classmethod
    def draw(
        cls, count: int, window_size: int, rng: np.random.Generator
    ) -> CGKEmbeddings:
        """Draw random embeddings. A walk averages two steps per word, so later coordinates would only be padding."""
        coins = rng.integers(2**32, size=(count, 2 * window_size), dtype=np.uint32) | 1
        is_sampled = np.zeros(coins.shape, bool)
        for segment in np.array_split(
            np.arange(2 * window_size), _N_SAMPLED_COORDINATES
        ):
            is_sampled[np.arange(count), rng.choice(segment, count)] = True
        return cls(coins, is_sampled)

    @classmethod
    def for_recall(
        cls, window_size: int, n_edits: int, recall: float, rng: np.random.Generator
    ) -> CGKEmbeddings:
        """Add embeddings until a ``recall`` fraction of randomly edited sequences share a key with their original."""
        originals = (
            rng.integers(
                2**32, size=(_N_TRIALS, window_size + n_edits), dtype=np.uint32
            )
            | 1
        )
        originals, edited = originals[:, :window_size], _apply_random_edits(
            originals, window_size, n_edits, rng
        )
        batches = []
        while len(originals) > (1 - recall) * _N_TRIALS:
            batches.append(embeddings := cls.draw(8, window_size, rng))
            missed = (embeddings.keys(originals) != embeddings.keys(edited)).all(axis=0)
            originals = originals[missed]
            edited = edited[missed]
        return cls(*map(np.concatenate, zip(*batches)))

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute an LSH key for each embedding and window. Windows hold 32-bit symbols, with 0 as padding.

        At each step, a walk emits the symbol at its cursor, then advances or stays based on a random bit
        derived from the step and the symbol. Two walks misaligned by an edit can therefore realign by
        chance, and remain aligned afterwards.
        """
        symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
        cursors = np.tile(
            np.arange(0, len(symbols), windows.shape[1] + 1), (len(self.coins), 1)
        )
        keys = np.tile(
            np.arange(1, len(self.coins) + 1, dtype=np.uint64)[:, None], len(windows)
        )
        for coins, is_sampled in zip(self.coins.T, self.is_sampled.T):
            output = symbols[cursors]
            keys[is_sampled] = keys[is_sampled] * GOLDEN_GAMMA + output[is_sampled]
            cursors += output * coins[:, None] >> 31
        return keys


class _SizeClass(NamedTuple):
    """LSH tables for items that share a window size, stored as sorted keys and the item index for each key."""

    window: int
    n_edits: int
    walks: CGKEmbeddings
    keys: np.ndarray
    items: np.ndarray


class ItemIndex:
    """LSH index of the items to search for."""

    def __init__(self, items: pa.Array, tolerance: EditTolerance):
        self._tolerance = tolerance
        words = _normalize_words(items)
        self._words = words.hashes()
        self._bounds = words.bounds
        self._is_known = {
            n: np.zeros(16 << len(self._words).bit_length(), bool)
            for n in _SCREENING_NGRAMS
        }
        for n, is_known in self._is_known.items():
            is_known[self._slots(self._words, n)] = True

        self._classes = []
        lengths = np.diff(self._bounds)
        (remaining,) = (lengths >= tolerance.min_words).nonzero()
        while len(remaining):
            window_size = int(lengths[remaining].min())
            in_class = lengths[remaining] <= window_size * _SIZE_RATIO
            members = remaining[in_class]
            remaining = remaining[~in_class]
            n_edits = tolerance.edits_for(int(lengths[members].max()))
            embeddings = CGKEmbeddings.for_recall(
                window_size,
                n_edits,
                tolerance.recall,
                np.random.default_rng([tolerance.seed, window_size]),
            )
            keys = embeddings.keys(
                _extract_windows(
                    self._words,
                    self._bounds[members],
                    self._bounds[members + 1],
                    window_size,
                )
            ).ravel()
            order = np.argsort(keys)
            self._classes.append(
                _SizeClass(
                    window_size,
                    n_edits,
                    embeddings,
                    keys[order],
                    members[order % len(members)],
                )
            )

    def search(self, texts: pa.Array) -> list[dict[int, int]]:
        """Return one dict per text, mapping the index of each matching item to its minimum edit distance."""
        words = _normalize_words(texts)
        word_hashes = words.hashes()
        matches: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for text_idx, item_idx, first_start, last_start in self._candidates(
            word_hashes, words.bounds
        ):
            pattern = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            max_edits = self._tolerance.edits_for(len(pattern))
            margin = len(pattern) // 2 + max_edits
            start, end = np.clip(
                [first_start - margin, last_start + len(pattern) + margin],
                *words.bounds[text_idx : text_idx + 2],
            )
            n_edits = min_edit_distance(pattern, word_hashes[start:end].tolist())
            if n_edits <= matches[text_idx].get(item_idx, max_edits):
                matches[text_idx][item_idx] = n_edits
        return matches

    def _candidates(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, first start, last start) for each cluster of windows colliding with an item.

        An edit changes at most n of a window's n-grams, so a window with too few indexed n-grams cannot
        match any item and is skipped before embedding.
        """
        known_prefix_sums = {
            n: lengths_to_offsets(is_known[self._slots(word_hashes, n)])
            for n, is_known in self._is_known.items()
        }
        word_to_text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for size_class in self._classes:
            starts = _prefilter_windows(
                size_class, known_prefix_sums, bounds, word_to_text
            )
            batch_size = max(_KEYS_PER_BATCH // len(size_class.walks.coins), 1)
            for batch in (
                starts[offset : offset + batch_size]
                for offset in range(0, len(starts), batch_size)
            ):
                item_idx, window_idx = _find_candidate_pairs(
                    size_class,
                    _extract_windows(
                        word_hashes,
                        batch,
                        bounds[word_to_text[batch] + 1],
                        size_class.window,
                    ),
                )
                text_idx = word_to_text[batch[window_idx]]
                hit_starts = batch[window_idx]
                is_cluster_start = is_run_start(item_idx, text_idx) | (
                    np.diff(hit_starts, prepend=0) > size_class.window
                )
                columns = (
                    text_idx[is_cluster_start],
                    item_idx[is_cluster_start],
                    hit_starts[is_cluster_start],
                    hit_starts[np.roll(is_cluster_start, -1)],
                )
                yield from zip(*(column.tolist() for column in columns))

    def _slots(self, word_hashes: np.ndarray, n: int) -> np.ndarray:
        return ngram_hashes(word_hashes, n).view(np.int64) & (
            len(self._is_known[n]) - 1
        )


def min_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from the pattern to any substring of the text (Myers' bit-vector algorithm)."""
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    last_row_mask = 1 << len(pattern) - 1
    all_rows_mask = (1 << len(pattern)) - 1
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
    return min_distance


def _prefilter_windows(
    size_class: _SizeClass,
    known_prefix_sums: dict[int, np.ndarray],
    bounds: np.ndarray,
    word_to_text: np.ndarray,
) -> np.ndarray:
    """Return the start offsets of windows with enough indexed n-grams, for every n, within their own text."""
    min_counts = {
        n: size_class.window - n + 1 - n * size_class.n_edits for n in known_prefix_sums
    }
    # The initial bigram pass ignores text boundaries so that it can compare whole arrays.
    bigram_sums = np.pad(known_prefix_sums[2], (0, size_class.window), mode="edge")
    (starts,) = (
        bigram_sums[size_class.window - 1 :][: len(word_to_text)]
        - bigram_sums[: len(word_to_text)]
        >= min_counts[2]
    ).nonzero()
    for n, prefix_sums in known_prefix_sums.items():
        ends = np.maximum(
            np.minimum(starts + size_class.window, bounds[word_to_text[starts] + 1])
            - n
            + 1,
            starts,
        )
        starts = starts[
            prefix_sums.take(ends, mode="clip") - prefix_sums.take(starts, mode="clip")
            >= min_counts[n]
        ]
    return starts


def _find_candidate_pairs(
    size_class: _SizeClass, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (item, window) index pairs that share an LSH key, in ascending order."""
    keys = size_class.walks.keys(windows).ravel()
    bucket_starts = np.searchsorted(size_class.keys, keys)
    (hits,) = (size_class.keys[bucket_starts % len(size_class.keys)] == keys).nonzero()
    counts = (
        np.searchsorted(size_class.keys, keys[hits], side="right") - bucket_starts[hits]
    )
    pairs = size_class.items[concat_ranges(bucket_starts[hits], counts)] * len(
        windows
    ) + np.repeat(hits % len(windows), counts)
    return np.divmod(np.unique(pairs), len(windows))


def _normalize_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    return words.respelled(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
        )
    )


def _extract_windows(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_size: int
) -> np.ndarray:
    """Return one row of ``window_size`` symbols per start offset, zero-padded from the corresponding end offset."""
    positions = starts[:, None] + np.arange(window_size)
    return (word_hashes.take(positions, mode="clip").astype(np.uint32) | 1) * (
        positions < ends[:, None]
    )


def _apply_random_edits(
    sequences: np.ndarray, window_size: int, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, deletions and substitutions to each sequence, then truncate to ``window_size``."""
    columns = np.arange(sequences.shape[1])
    for _ in range(n_edits):
        edit_pos = rng.integers(window_size, size=(len(sequences), 1))
        shift = rng.integers(-1, 2, (len(sequences), 1))
        sequences = np.take_along_axis(
            sequences,
            np.clip(columns + shift * (columns >= edit_pos), 0, columns[-1]),
            axis=1,
        )
        new_symbols = rng.integers(2**32, size=edit_pos.shape, dtype=np.uint32) | 1
        sequences = np.where(
            (columns == edit_pos) & (shift < 1), new_symbols, sequences
        )
    return sequences[:, :window_size]
