"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., length - 1`` for each length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first item and each item that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a mask of run starts."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers so that similar inputs give dissimilar outputs."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(29))


class RollingHash:
    """Polynomial rolling hash that hashes any span of a sequence in constant time, independent of its position."""

    def __init__(self, symbols: np.ndarray) -> None:
        terms = np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
        terms *= symbols.astype(np.uint64) + np.uint64(1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._inverse_powers = np.cumprod(
            np.full(len(symbols) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of each span ``symbols[start:end]``."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes, and the value offsets. The array must not contain nulls."""
    large_values = values.cast(pa.large_binary())
    offsets = np.frombuffer(large_values.buffers()[1], np.int64)[
        large_values.offset : large_values.offset + len(large_values) + 1
    ]
    return (
        np.frombuffer(large_values.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ],
        offsets - offsets[0],
    )


def binary_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return a binary array of the slices ``data[start:end]``."""
    return pa.array(
        [
            data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        pa.binary(),
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    items: pa.Array, list_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group items into ``num_lists`` lists by ``list_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(num_lists + 1)).astype(np.int32), items
    )


def chunk_by_bytes(
    values: pa.Array, target_bytes: int, split_mask: np.ndarray | None = None
) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` of a binary array, split only where ``split_mask`` allows."""
    starts = lengths_to_offsets(pc.binary_length(values).to_numpy() + 1)[:-1]
    candidates = (
        np.arange(len(values)) if split_mask is None else np.flatnonzero(split_mask)
    )
    chunk_starts = candidates[
        run_start_mask(starts[candidates] // target_bytes)
    ].tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(values)])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each contains about ``target_bytes`` of a binary column."""
    for batch in batches:
        for row_slice in chunk_by_bytes(batch[column], target_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key spans two batches. Callers must bound the rows per key."""
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        remainder = combined[last_group_start:]
    if remainder is not None:
        yield remainder
