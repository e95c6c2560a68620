"""Per-worker cache of token ids for short text pieces, backed by fixed-size arrays."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from firmwatch.llm.arrays import (
    interleave_by_mask,
    list_array,
    get_list_buffers,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
    get_text_buffers,
)

# A key is the piece's bytes, zero-padded, followed by a length byte. Pieces that do not fit are never cached.
_KEY_BYTES = 24


class PieceCache:
    """A direct-mapped cache: each piece hashes to one slot, and a new entry evicts the previous one.

    Slots store the full key, so a collision causes re-encoding but never returns wrong ids. Token ids are stored
    contiguously, and the cache is cleared when they would exceed ``max_ids``. It uses about 100 MB by default.
    """

    def __init__(self, slots: int = 2**21, max_ids: int = 2**23):
        self._slot_count = slots
        self._max_ids = max_ids
        self._id_count = 0

    @cached_property
    def _arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The slot keys, per-slot ``(start, count)`` extents and token id buffer, allocated lazily on first use."""
        keys = np.zeros((self._slot_count, _KEY_BYTES // 8), np.uint64)
        return (
            keys,
            np.zeros((self._slot_count, 2), np.int32),
            np.zeros(self._max_ids, np.uint32),
        )

    def ids(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each non-empty piece, passing only cache misses to ``encode``."""
        cached_keys, extents, cached_ids = self._arrays
        keys, is_cacheable = _build_keys(pieces)
        slots = (_hash_keys(keys) % self._slot_count).astype(np.intp)
        is_hit = is_cacheable & (cached_keys[slots] == keys).all(axis=1)
        starts, counts = extents[slots[is_hit]].T
        hit_ids = list_array(
            counts_to_offsets(counts), cached_ids[concat_ranges(starts, counts)]
        )

        miss_ids = encode(pieces.filter(~is_hit))
        should_insert = is_cacheable & ~is_hit
        self._remember(
            slots[should_insert],
            keys[should_insert],
            miss_ids.filter(is_cacheable[~is_hit]),
        )
        return interleave_by_mask(is_hit, hit_ids, miss_ids)

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, encoded: pa.ListArray
    ) -> None:
        cached_keys, extents, cached_ids = self._arrays
        slots, first_indices = np.unique(slots, return_index=True)
        ids, offsets = get_list_buffers(encoded.take(first_indices))
        if self._id_count + len(ids) > self._max_ids:
            cached_keys[:], self._id_count = 0, 0
        if len(ids) <= self._max_ids:
            start, self._id_count = self._id_count, self._id_count + len(ids)
            cached_ids[start : self._id_count] = ids
            extents[slots] = np.column_stack([start + offsets[:-1], np.diff(offsets)])
            cached_keys[slots] = keys[first_indices]


def _build_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's cache key as 64-bit words, and a mask of the pieces short enough to cache."""
    data, offsets = get_text_buffers(pieces)
    lengths = np.diff(offsets)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(data + bytes(_KEY_BYTES), np.uint8), _KEY_BYTES
    )
    keys = np.ascontiguousarray(
        windows[offsets[:-1]] * (np.arange(_KEY_BYTES) < lengths[:, None])
    )
    keys[:, -1] = np.minimum(lengths, _KEY_BYTES)
    return keys.view(np.uint64), lengths < _KEY_BYTES


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for column in keys.T:
        hashes = splitmix64(hashes + column)
    return hashes
