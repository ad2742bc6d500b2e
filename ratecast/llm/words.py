"""Dictionary-encode the words in a batch of texts as integer arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ratecast.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64


class Words(NamedTuple):
    """A word sequence stored as indices into ``vocabulary``. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. Texts must be non-null."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = cls(
            encoded.indices.to_numpy(),
            lengths_to_offsets(word_lists.value_lengths().to_numpy()),
            encoded.dictionary,
        )
        return words.respelled(words.vocabulary)

    def respelled(self, vocabulary: pa.Array) -> Words:
        """Return a copy that uses ``vocabulary``, dropping words that map to an empty string."""
        is_empty = pc.binary_length(vocabulary).to_numpy() == 0
        dropped = np.flatnonzero(is_empty[self.codes])
        return Words(
            np.delete(self.codes, dropped),
            self.bounds - np.searchsorted(dropped, self.bounds),
            vocabulary,
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across batches and processes."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return mix64(hashes + np.uint64(seed))[self.codes]

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each sliding window of ``n`` hashes, indexed by start position."""
    n_ngrams = max(len(hashes) - n + 1, 0)
    combined = hashes[:n_ngrams].copy()
    for offset in range(1, n):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_ngrams]
    return mix64(combined)
