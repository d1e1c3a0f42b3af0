"""One partition of the corpus's enhanced suffix array, with a stack-based traversal of its LCP intervals.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordertide.llm.arrays import (
    RollingHash,
    concat_ranges,
    get_binary_buffers,
    run_start_mask,
)
from ordertide.llm.excerpts import NO_BYTE


class EnhancedSuffixArray:
    """Sorted suffixes of distinct excerpts, with their longest common prefix (LCP) array and preceding bytes.

    Suffixes are sorted separately per key, so results do not depend on how keys are partitioned.
    An excerpt with multiple ``copies`` is added twice: once for its first copy and once for all ``later`` copies.
    Entry i is the suffix at byte offset ``shifts[i]`` of the excerpt in row ``rows[i]``.
    """

    def __init__(self, excerpts: pa.RecordBatch, width: int) -> None:
        self._excerpts = excerpts
        excerpt_rows = np.append(
            np.arange(len(excerpts)), np.flatnonzero(excerpts["copies"].to_numpy() > 1)
        )
        window_counts = excerpts["windows"].to_numpy()[excerpt_rows]
        rows = np.repeat(excerpt_rows, window_counts)
        shifts = concat_ranges(window_counts)
        prefix_bytes, offsets = get_binary_buffers(
            pc.binary_slice(excerpts["data"], 0, window_counts.max() + width)
        )
        starts = offsets[rows] + shifts
        prev_bytes = np.where(
            shifts == 0, excerpts["before"].to_numpy()[rows], prefix_bytes[starts - 1]
        )

        keys = excerpts["key"].to_numpy().view(np.uint64)[rows]
        candidates = _in_left_diverse_buckets(
            RollingHash(prefix_bytes).of(starts, starts + width) + keys, prev_bytes
        )
        texts = excerpts["data"].to_pylist()
        suffixes = (
            texts[row][shift:]
            for row, shift in zip(
                rows[candidates].tolist(), shifts[candidates].tolist()
            )
        )
        sorted_entries = sorted(
            zip(keys[candidates].tolist(), suffixes, candidates.tolist())
        )
        order = np.array([entry for _, _, entry in sorted_entries], np.int64)
        self.suffixes = [suffix for _, suffix, _ in sorted_entries]
        self.rows = rows[order]
        self.shifts = shifts[order]
        self.before = prev_bytes[order]
        self.later = order >= window_counts[: len(excerpts)].sum()
        lcp = np.array(
            list(map(_common_prefix_length, [b"", *self.suffixes], self.suffixes)),
            np.int64,
        )
        self.common_prefixes = np.where(
            (lcp < width) | run_start_mask(keys[order]), 0, lcp
        ).tolist()

    def column(self, name: str) -> np.ndarray:
        """Return the value of the given excerpt column for each entry."""
        return self._excerpts[name].to_numpy()[self.rows]

    def maximal_repeats(self) -> Iterator[tuple[int, int, int]]:
        """Yield each maximal repeat's length and the range ``[low, high)`` of its occurrences, in post-order.

        Every LCP interval is right-maximal. It is yielded only if it is also left-maximal, meaning that its suffixes
        are not all preceded by the same byte.
        """
        context_changes = np.cumsum(_left_context_changes(self.before)).tolist()
        stack = [(0, 0)]
        for high, lcp in enumerate([*self.common_prefixes[1:], 0], 1):
            low = high - 1
            while lcp < stack[-1][0]:
                length, low = stack.pop()
                if context_changes[high - 1] > context_changes[low]:
                    yield length, low, high
            if lcp > stack[-1][0]:
                stack.append((lcp, low))

    def longest_earlier_repeats(self) -> np.ndarray:
        """Return, per entry, the length of its longest maximal repeat that also occurs earlier in the corpus, or 0."""
        sort_keys = (
            self.column("start") + self.shifts,
            self.column("version"),
            self.column("doc_id"),
            self.later,
        )
        corpus_rank = np.argsort(np.lexsort(sort_keys)).tolist()
        lengths = [0] * len(corpus_rank)
        # Entries that were the first occurrence of every repeat so far. The others already have their final length.
        unresolved: list[int] = []
        scanned = 0
        for length, low, high in self.maximal_repeats():
            unresolved.extend(range(scanned, high))
            scanned = high
            start = bisect_left(unresolved, low)
            first = min(unresolved[start:], key=corpus_rank.__getitem__)
            for entry in unresolved[start:]:
                lengths[entry] = 0 if entry == first else length
            unresolved[start:] = [first]
        return np.array(lengths, np.int64)


def _left_context_changes(prev_bytes: np.ndarray) -> np.ndarray:
    return run_start_mask(prev_bytes) | (prev_bytes == NO_BYTE)


def _in_left_diverse_buckets(
    prefix_hashes: np.ndarray, prev_bytes: np.ndarray
) -> np.ndarray:
    """Return the indices of the suffixes that need sorting.

    A prefix bucket whose suffixes are all preceded by the same byte contains no maximal repeat and is skipped.
    """
    order = np.argsort(prefix_hashes)
    is_bucket_start = run_start_mask(prefix_hashes[order])
    buckets = np.cumsum(is_bucket_start)
    is_left_diverse = np.zeros(len(order) + 1, bool)
    is_left_diverse[
        buckets[_left_context_changes(prev_bytes[order]) & ~is_bucket_start]
    ] = True
    return order[is_left_diverse[buckets]]


def _common_prefix_length(smaller: bytes, larger: bytes) -> int:
    if larger.startswith(smaller):
        return len(smaller)
    size = min(len(smaller), len(larger))
    differing_bits = int.from_bytes(smaller[:size]) ^ int.from_bytes(larger[:size])
    return size - (differing_bits.bit_length() + 7) // 8
