"""NumPy helpers for ragged arrays inside a task.

Many short sequences are stored as one flat array with ``offsets``: sequence i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand sequence sizes into each element's sequence index and position in that sequence."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans. Sums of hashes wrap around on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list column, treating nulls as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(
    values: np.ndarray, offsets: np.ndarray, width: int = 8
) -> pa.BinaryArray:
    """Encode each 64-bit integer sequence as one binary value, keeping ``width`` low bytes each."""
    data = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
    )
    byte_offsets = pa.array(offsets * width, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, width=8
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``to_binary_array`` into values and offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    _, offsets, data = column.cast(pa.binary()).buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    low_bytes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].reshape(
        -1, width
    )
    values = np.zeros((len(low_bytes), 8), np.uint8)
    values[:, :width] = low_bytes
    return values.view(np.int64).ravel(), (offsets - offsets[0]) // width


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def join_sorted(
    probe_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join ``probe_keys`` to ``sorted_keys`` and return the matching indices into each."""
    match_starts = np.searchsorted(sorted_keys, probe_keys)
    probe_idx, match_offsets = spread(
        np.searchsorted(sorted_keys, probe_keys, "right") - match_starts
    )
    return probe_idx, match_starts[probe_idx] + match_offsets


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_hash_filter(hashes: np.ndarray) -> np.ndarray:
    """Build a single-hash Bloom filter for ``might_contain``, with 32 to 64 buckets per entry."""
    buckets = np.zeros(32 << len(hashes).bit_length(), bool)
    buckets[_bucket_indices(buckets, hashes)] = True
    return buckets


def might_contain(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test hashes against the filter, with no false negatives and at most 3% false positives."""
    return buckets[_bucket_indices(buckets, hashes)]


def _bucket_indices(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(buckets) - 1)
