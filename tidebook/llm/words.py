"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidebook.llm.arrays import (
    lengths_to_bounds,
    combine_hashes,
    concat_ranges,
    row_sums,
    mix64,
    to_binary_array,
)

# An alphabet is a lookup table of the UTF-8 bytes that count as part of a word. Non-ASCII bytes always do.
NON_WHITESPACE = bytes(not bytes([code]).isspace() for code in range(256))
LETTERS_AND_DIGITS = bytes(code > 127 or bytes([code]).isalnum() for code in range(256))

_CHUNK_BYTES = 8
_PREFIX_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(_CHUNK_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains the words from ``bounds[t]`` up to
    ``bounds[t + 1]``, and its bytes are ``data[text_starts[t]:text_starts[t + 1] - 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            return combine_hashes(
                mix64(
                    chunks[starts]
                    & _PREFIX_MASKS[np.minimum(remaining_bytes, _CHUNK_BYTES)]
                ),
                remaining_bytes,
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > _CHUNK_BYTES)
        n_extra_chunks = (
            self.ends[long_words] - self.starts[long_words] - 1
        ) // _CHUNK_BYTES
        word_indices = np.repeat(long_words, n_extra_chunks)
        extra_hashes = hash_chunks(
            self.starts[word_indices] + _CHUNK_BYTES * concat_ranges(1, n_extra_chunks),
            self.ends[word_indices],
        )
        hashes[long_words] += row_sums(
            extra_hashes, lengths_to_bounds(n_extra_chunks), np.uint64
        )
        return hashes

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = to_binary_array(np.frombuffer(self.data, np.uint8), offsets)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)).view(
            pa.string()
        )


def split_words(
    texts: pa.Array, alphabet: bytes = NON_WHITESPACE, *, lower: bool = False
) -> TokenizedTexts:
    """Tokenize each text into maximal runs of ``alphabet`` bytes. ``lower`` only lowercases A to Z."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * _CHUNK_BYTES])
    is_word_byte = np.frombuffer(data.translate(alphabet), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = 1 + lengths_to_bounds(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    return TokenizedTexts(
        data.lower() if lower else data,
        starts,
        ends,
        starts.searchsorted(text_starts),
        text_starts,
    )
