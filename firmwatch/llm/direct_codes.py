"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integer encoding with random access.

The first level stores the lowest bits of every value, plus a continuation bitmap marking the values that have more
bits. The next level stores the next bits of only those values, and so on. A value's index in the next level is the
number of set bits before its own, which a rank directory provides in constant time. Reading one value therefore
accesses only a few bytes per level.
"""

from collections.abc import Sequence

import numpy as np

LEVELS_TYPE = (
    "ARRAY<STRUCT<width: INT, chunks: BINARY, continues: BINARY, ranks: BINARY>>"
)

# Bit width of each level. Each width must divide 8, and together they must cover 32 bits.
WIDTHS = (8, 4, 4, 8, 8)

# The rank directory stores one 32-bit count per block of this many 64-bit bitmap words.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


def encode(values: np.ndarray, widths: Sequence[int] = WIDTHS) -> list[dict]:
    """Encode uint32 ``values`` into little-endian levels. The last level has no bitmap or rank directory."""
    if sum(widths) < 32 or any(8 % width for width in widths):
        raise ValueError(
            "each width must divide 8, and together they must cover 32 bits"
        )
    levels = []
    for width in widths:
        level = {
            "width": width,
            "chunks": _pack_bits(values & (2**width - 1), width),
            "continues": b"",
            "ranks": b"",
        }
        levels.append(level)
        has_more_bits = values >= 2**width
        if not has_more_bits.any():
            break
        # Always pad by at least one bit, so that a rank query just past the last value stays in bounds.
        bitmap = np.packbits(
            np.pad(has_more_bits, (0, _BLOCK_BITS - len(has_more_bits) % _BLOCK_BITS)),
            bitorder="little",
        )
        block_popcounts = (
            np.bitwise_count(bitmap.view("<u8")).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        )
        level.update(
            continues=bitmap.tobytes(),
            ranks=(np.cumsum(block_popcounts) - block_popcounts)
            .astype("<u4")
            .tobytes(),
        )
        values = values.compress(has_more_bits) >> width
    return levels


def take(levels: Sequence[dict], indices: np.ndarray) -> np.ndarray:
    """Decode only the values at ``indices``."""
    level, *remaining_levels = levels
    values = _unpack_bits_at(level["chunks"], indices, level["width"]).astype(np.uint32)
    if remaining_levels:
        continued_indices = np.flatnonzero(
            _unpack_bits_at(level["continues"], indices, 1)
        )
        values[continued_indices] |= (
            take(remaining_levels, _rank(level, indices[continued_indices]))
            << level["width"]
        )
    return values


def decode_range(levels: Sequence[dict], start: int, stop: int) -> np.ndarray:
    """Decode the values in ``[start, stop)``. They are contiguous in every level, so each needs one rank query."""
    level, *remaining_levels = levels
    values = _unpack_bit_range(level["chunks"], start, stop, level["width"]).astype(
        np.uint32
    )
    if remaining_levels:
        continued_indices = np.flatnonzero(
            _unpack_bit_range(level["continues"], start, stop, 1).view(bool)
        )
        next_start = int(_rank(level, np.array([start]))[0])
        values[continued_indices] |= (
            decode_range(
                remaining_levels, next_start, next_start + len(continued_indices)
            )
            << level["width"]
        )
    return values


def _rank(level: dict, indices: np.ndarray) -> np.ndarray:
    """Count the values before each index that continue into the next level."""
    block, bit_offset = np.divmod(indices, _BLOCK_BITS)
    words = np.frombuffer(level["continues"], "<u8").reshape(-1, _BLOCK_WORDS)[block]
    # The left shift discards the bits at and after the index; a shift of 64 discards the whole word.
    shifts = np.clip(
        64 * np.arange(1, _BLOCK_WORDS + 1) - bit_offset[:, None], 0, 64
    ).astype(np.uint64)
    return np.frombuffer(level["ranks"], "<u4")[block] + np.bitwise_count(
        words << shifts
    ).sum(axis=1, dtype=np.int64)


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    chunks_per_byte = 8 // width
    chunks = np.pad(chunks.astype(np.uint8), (0, -len(chunks) % chunks_per_byte))
    return sum(
        chunks[slot::chunks_per_byte] << slot * width for slot in range(chunks_per_byte)
    ).tobytes()


def _unpack_bits_at(packed: bytes, indices: np.ndarray, width: int) -> np.ndarray:
    byte_index, shift = np.divmod(indices * width, 8)
    return np.frombuffer(packed, np.uint8)[byte_index] >> shift & (2**width - 1)


def _unpack_bit_range(packed: bytes, start: int, stop: int, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    byte_slice = np.frombuffer(packed, np.uint8)[
        start // chunks_per_byte : -(-stop // chunks_per_byte)
    ]
    chunks = np.column_stack(
        [byte_slice >> slot * width & (2**width - 1) for slot in range(chunks_per_byte)]
    )
    return chunks.ravel()[start % chunks_per_byte :][: stop - start]
