"""NumPy and Arrow idioms for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All members of the ranges ``start .. start + size - 1``: the index of each one's range, and its value."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``. A larger item gets a slice of its own."""
    bounds, first = sizes_to_offsets(sizes), 0
    while first < len(sizes):
        end = max(
            int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1, first + 1
        )
        yield slice(first, end)
        first = end


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Numbers from 0, in order of first appearance, that are equal exactly where the values are; and those values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Whether each of the numbers from ``dense_ids`` appears for the first time."""
    return is_run_start(np.maximum.accumulate(ids))


def is_repeated(ids: np.ndarray) -> np.ndarray:
    """Whether each of the numbers from ``dense_ids`` appears more than once."""
    return np.bincount(ids)[ids] > 1


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between consecutive ``bounds``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix of bytes as one value."""
    rows, width = matrix.shape
    return to_binary_array(
        np.ascontiguousarray(matrix).reshape(-1), np.arange(rows + 1) * width
    )


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_record_array(layout: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """A structured array from its columns."""
    records = np.empty(len(next(iter(fields.values()))), layout)
    for name in layout.names:
        records[name] = fields[name]
    return records


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values after which every bit depends on all others (the SplitMix64 finaliser)."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
