"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldlens.llm.batches import flatten_bytes, lengths_to_offsets, concat_ranges

# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


class RaggedArray(NamedTuple):
    """Variable-length rows, one per text. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at the given indices."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def distinct(self) -> RaggedArray:
        """Return a copy with the values in each row sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return RaggedArray(
            values[unique_indices], np.searchsorted(unique_indices, self.offsets)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset of ``data``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_words(
    texts: pa.Array | pa.ChunkedArray,
    separators: str = string.whitespace,
    fold_case: bool = True,
) -> RaggedArray:
    """Split each text on ASCII ``separators`` and hash its words in order. ``fold_case`` lowercases A to Z."""
    uppercase = string.ascii_uppercase if fold_case else ""
    translation = bytes.maketrans(
        (uppercase + separators).encode(),
        (uppercase.lower() + " " * len(separators)).encode(),
    )
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(
        np.insert(data, offsets, ord(" ")).tobytes().translate(translation), np.uint8
    )
    is_separator = normalized == ord(" ")
    boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # A word's hash is the sum of its 8-byte chunk hashes, each mixed with the bytes remaining from that chunk's start.
    chunks = byte_windows(normalized, "<u8")

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            mix64(chunks[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_words] - 1) // 8
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    extra_hashes = hash_chunks(
        np.repeat(starts[long_words], n_extra) + chunk_offsets,
        np.repeat(lengths[long_words], n_extra) - chunk_offsets,
    )
    hashes[long_words] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(n_extra)[:-1]
    )
    return RaggedArray(
        hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def hash_normalized_words(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Hash words as :func:`hash_words` does, ignoring case and punctuation in any script."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    return hash_words(normalized, string.whitespace + string.punctuation)


def hash_shingles(words: RaggedArray, width: int, keep_short: bool) -> RaggedArray:
    """Hash each shingle of ``width`` words, in order. With ``keep_short``, a shorter non-empty text forms one shingle."""
    sizes = words.sizes
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, int(keep_short)))
    starts = concat_ranges(words.offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        word_hashes = words.values.take(starts + position, mode="clip")
        word_hashes[offsets[:-1][(counts > 0) & (sizes <= position)]] = 0
        hashes = mix64(hashes + word_hashes)
    return RaggedArray(hashes, offsets)
