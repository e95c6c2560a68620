"""Vectorised 64-bit hashing of words and word n-grams over batches of texts."""

import string

import numpy as np
import pyarrow as pa

from firmwatch.llm.arrays import (
    make_byte_class,
    byte_class_mask,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
    get_text_buffers,
)

# Byte classes that define a word: anything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_SPACE = make_byte_class(set(range(256)) - set(string.whitespace.encode()))
ALPHANUMERIC = make_byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def hash_words(texts: pa.Array, word_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word after ASCII lowercasing, and each text's offset into the hashes."""
    data, text_offsets = get_text_buffers(texts)
    is_word_byte = byte_class_mask(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return _hash_byte_ranges(data.lower(), starts, lengths), np.searchsorted(
        starts, text_offsets
    )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each word, zero-padding past the end of the array."""
    padded = np.concatenate([word_hashes, np.zeros(n, np.uint64)])
    ngram_hashes = word_hashes
    for shift in range(1, n):
        ngram_hashes = (
            ngram_hashes * _HASH_MULTIPLIER + padded[shift : shift + len(word_hashes)]
        )
    return splitmix64(ngram_hashes)


def ngram_starts(offsets: np.ndarray, n: int) -> np.ndarray:
    """Return the start index of every n-gram that lies entirely within one text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - n + 1, 0))


def _hash_byte_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range by summing the hashes of its 8-byte chunks, each mixed with the remaining byte count."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    values = (
        uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        splitmix64(values + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER),
        counts_to_offsets(chunk_counts)[:-1],
    )
