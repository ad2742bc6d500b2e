"""Encode texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from ratecast.llm.arrays import binary_array, flatten_binary_array

_MAX_CACHED_PIECES = 500_000

# UTF-8 lead bytes of whitespace characters, including control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.array(
    [chr(byte).isascii() and chr(byte).isalpha() for byte in range(256)]
)


class TextEncoder:
    """Batch encoder whose output matches tokenizing each full text without adding special tokens.

    Byte-level tokenizers never merge across the start of a word. For these, texts are split at word
    boundaries and each distinct segment is encoded once, which takes about a third of the time.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        self._cuts_words = _preserves_word_boundaries(self._tokenizer)
        # Whitespace before an added token is encoded like trailing whitespace, so don't split there.
        added_lead_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = ~np.isin(
            np.arange(256), _WHITESPACE_LEAD_BYTES + added_lead_bytes
        )
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Texts must be non-null."""
        data, offsets = flatten_binary_array(texts)
        boundaries = (
            _find_word_boundaries(data, offsets, self._starts_word)
            if self._cuts_words
            else np.unique(offsets)
        )
        segments = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        if len(self._known) > _MAX_CACHED_PIECES or not self._cuts_words:
            self._known.clear()
        for uncached in batched(
            (segment for segment in distinct_segments if segment not in self._known),
            1000,
        ):
            encodings = self._tokenizer.encode_batch_fast(
                uncached, add_special_tokens=False
            )
            self._known.update(
                zip(
                    uncached,
                    (
                        np.array(encoding.ids, self.dtype).tobytes()
                        for encoding in encodings
                    ),
                )
            )
        packed_ids = pa.array(
            [self._known[segment] for segment in distinct_segments], pa.binary()
        )
        id_bytes, segment_offsets = flatten_binary_array(
            packed_ids.take(segments.indices)
        )
        return (
            id_bytes.view(self.dtype),
            segment_offsets[np.searchsorted(boundaries, offsets)]
            // self.dtype.itemsize,
        )


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(set(token.content) & set(" \n.,") for token in added_tokens)
    )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    """Return the byte offsets where the byte-level regex always splits, regardless of context.

    Splits occur before a space or newline that precedes a word, after such a newline, and between
    a letter and a period or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    prev_byte, next_byte = data[:-1], data[1:]
    word_follows = starts_word[next_byte] & ~is_boundary[1:-1]
    newline_before_word = (prev_byte == ord("\n")) & word_follows
    is_boundary[:-2] |= ((prev_byte == ord(" ")) & word_follows) | newline_before_word
    is_boundary[1:-1] |= newline_before_word | (
        _IS_LETTER[prev_byte] & ((next_byte == ord(".")) | (next_byte == ord(",")))
    )
    return np.flatnonzero(is_boundary)
