"""NumPy and Arrow helpers for processing record batches inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task expands into arrays at once; small enough for the arrays to fit in the CPU cache.
SLICE_BYTES = 2**18

# Fixed cost added to each row's text size, so that a slice of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 64


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of ``starts`` and ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, never splitting a text."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, target_bytes
    )


def get_text_buffers(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte offsets of ``texts``, which must be non-null."""
    joined = pc.binary_join(
        list_array(np.array([0, len(texts)]), texts.cast(pa.binary())), b""
    )
    return joined[0].as_py(), counts_to_offsets(pc.binary_length(texts).to_numpy())


def make_byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a 256-entry membership lookup table for ``byte_class_mask``."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


def byte_class_mask(data: bytes, byte_class: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to a class built by ``make_byte_class``."""
    return np.frombuffer(data.translate(byte_class), bool)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def get_list_buffers(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of numeric ``lists``, which must be non-null."""
    return pc.list_flatten(lists).to_numpy(), counts_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def interleave_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric ``key`` so that no key spans two batches. Group sizes must be bounded."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
