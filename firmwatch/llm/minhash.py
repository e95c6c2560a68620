"""Shingle sets and banded MinHash signatures for locality-sensitive hashing (LSH)."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from firmwatch.llm.arrays import counts_to_offsets, concat_ranges, splitmix64
from firmwatch.llm.words import NON_SPACE, hash_ngrams, hash_words

# Signatures keep one byte of each MinHash value, so a band packs into a single 64-bit integer.
BAND_ROWS = 8


def min_band_count(similarity: float, band_rows: int, miss_probability: float) -> int:
    """Return the minimum number of bands for a false negative rate of at most ``miss_probability`` at ``similarity``."""
    if not (0 < similarity <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "similarity must lie in (0, 1] and the probability of a miss in (0, 1)"
        )
    collision_prob = similarity**band_rows
    return (
        math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


@dataclass(frozen=True)
class Banding:
    """LSH parameters: the number of ``bands``, and how many MinHash values must match before an exact comparison."""

    bands: int
    least_agreement: int

    @classmethod
    def finding(cls, similarity: float, miss_probability: float) -> "Banding":
        """Choose parameters so each filter misses a pair at exactly ``similarity`` with at most ``miss_probability``."""
        num_bands = min_band_count(similarity, BAND_ROWS, miss_probability)
        agreement_pmf = np.ones(1)
        for _ in range(num_bands * BAND_ROWS):
            agreement_pmf = np.convolve(agreement_pmf, [1 - similarity, similarity])
        return cls(
            num_bands,
            sum(bool(cdf <= miss_probability) for cdf in accumulate(agreement_pmf)),
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``shingle_size``-word shingles as sorted 64-bit hashes, and the per-text offsets.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    word_hashes, offsets = hash_words(texts, NON_SPACE)
    counts = np.diff(offsets)
    # Zero-pad each text so that a short one still fills a complete shingle.
    starts = offsets + (shingle_size - 1) * np.arange(len(offsets))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = word_hashes
    counts = np.maximum(counts - shingle_size + 1, counts > 0)
    shingles = hash_ngrams(padded, shingle_size)[concat_ranges(starts[:-1], counts)]
    offsets = counts_to_offsets(counts)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return two 64-bit checksums per shingle set, for identifying identical sets."""
    prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
    prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(shingles), np.cumsum(
        splitmix64(shingles)
    )
    return np.diff(prefix_sums[offsets], axis=0).view(np.int64)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_bands: int
) -> np.ndarray:
    """Return MinHash signatures of shape (sets, bands).

    Each MinHash value uses its own universal hash ``(a x + b) mod 2^32``. Empty sets get an all-zero signature.
    """
    num_hashes = num_bands * BAND_ROWS
    multipliers, increments = (
        splitmix64(np.arange(1, 2 * num_hashes + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(num_hashes, 2)
        .T
    )
    non_empty = np.diff(offsets) > 0
    values = shingles.astype(np.uint32)
    starts = offsets[:-1][non_empty]
    hashed = np.empty_like(values)
    minhashes = np.empty((num_hashes, len(starts)), np.uint32)
    for multiplier, increment, minhash_row in zip(
        multipliers | 1, increments, minhashes
    ):
        np.multiply(values, multiplier, out=hashed)
        hashed += increment
        np.minimum.reduceat(hashed, starts, out=minhash_row)

    signature_bytes = np.zeros((len(non_empty), num_hashes), np.uint8)
    signature_bytes[non_empty] = minhashes.T.astype(np.uint8)
    return signature_bytes.view("<i8")
