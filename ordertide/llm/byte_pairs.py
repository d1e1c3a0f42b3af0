"""Vectorized byte-level BPE that applies merges to a whole batch of text at once rather than word by word.

Each task extracts the distinct words from its documents, several megabytes at a time. An inverted index maps each
mergeable token pair to its positions in those words. Merges are applied in rank order, each at all of its positions in
one step, and only adjacent pairs are reindexed. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ordertide.llm.arrays import (
    chunk_by_bytes,
    concat_ranges,
    get_binary_buffers,
    lengths_to_offsets,
    run_start_mask,
    run_lengths,
    make_struct_array,
)
from ordertide.llm.documents import ARROW_BATCH_BYTES, CHUNK_BYTES, with_arrow_columns
from ordertide.llm.word_split import SPLIT_PATTERN, split_words

# Limit the size because the vocabulary is serialized to every task.
MAX_VOCAB_SIZE = 1 << 20

_SENTINEL = -1
_TOKEN_ID_DTYPE = np.dtype("<u4")
# Index the initial pairs in chunks to bound the size of intermediate arrays.
_POSITIONS_PER_STEP = 1 << 17


class Vocabulary:
    """A BPE vocabulary indexed by rank. Each byte is a token, and every longer token merges two lower-ranked tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if max(ranks.values()) >= MAX_VOCAB_SIZE or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"a vocabulary needs a token for every byte and ranks below {MAX_VOCAB_SIZE}"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_at]] * MAX_VOCAB_SIZE + ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _SENTINEL], np.int32)

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local rank file with a Base64-encoded token and its rank on each line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each token pair, or -1 if the pair has no merge."""
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) * MAX_VOCAB_SIZE + right)
        ]


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, packed as little-endian uint32, the format that training jobs read.

    Null and empty texts produce no tokens, and there are no special tokens. Ties between overlapping pairs merge
    leftmost first. Malformed UTF-8 is replaced with U+FFFD, and letter classification follows the Unicode version used
    by ``split_words``. With ``round_trip``, a ``decoded`` column contains the bytes decoded from the ids.

    Every row is tokenized without truncation, including duplicates and rows with a null id. Existing columns with the
    output names are overwritten, other columns pass through, and empty input produces empty output.
    """

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        packed_ids = _encode(texts, vocabulary)
        fields = {
            "n_tokens": np.diff(get_binary_buffers(packed_ids)[1])
            // _TOKEN_ID_DTYPE.itemsize,
            "token_ids": packed_ids,
        }
        return (
            make_struct_array(**fields, decoded=_decode(packed_ids, vocabulary))
            if round_trip
            else make_struct_array(**fields)
        )

    output_schema = "n_tokens long, token_ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return with_arrow_columns(
        docs, encode_batch, output_schema, portion_bytes=ARROW_BATCH_BYTES
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the packed ``token_ids`` into a ``decoded`` column. Null yields empty bytes, and unknown ids raise."""
    return with_arrow_columns(
        encoded_df,
        lambda ids: make_struct_array(decoded=_decode(ids, vocabulary)),
        "decoded binary",
        "token_ids",
    )


class BpeMerger:
    """Applies BPE merges to words stored as doubly linked lists of tokens, each indexed by its first byte's position."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, self._offsets = get_binary_buffers(words)
        self._vocabulary = vocabulary
        self._tokens = vocabulary.byte_ranks[data]
        positions = np.arange(len(data), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[self._offsets[:-1]] = self._after[self._offsets[1:] - 1] = (
            _SENTINEL
        )
        # Merge rank of the pair starting at each position. Index entries that do not match it are stale.
        self._pending = np.full(len(data), _SENTINEL, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []
        for chunk in np.array_split(
            positions, len(positions) // _POSITIONS_PER_STEP + 1
        ):
            self._post(chunk[self._after[chunk] != _SENTINEL])

    def run(self) -> pa.LargeListArray:
        """Apply all merges in rank order and return each word's token ids."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            positions = np.concatenate(self._index.pop(rank))
            positions = positions[self._pending[positions] == rank]
            if len(positions):
                self._merge(np.sort(positions), rank)
                if self._ranks and self._ranks[0] < rank:
                    raise ValueError(
                        f"token {self._ranks[0]} is ranked before its part {rank}"
                    )
        token_positions = np.flatnonzero(self._tokens != _SENTINEL)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_positions, self._offsets),
            self._tokens[token_positions],
        )

    def _merge(self, left_pos: np.ndarray, rank: int) -> None:
        right_pos = self._after[left_pos]
        overlaps = right_pos[:-1] == left_pos[1:]
        if overlaps.any():
            keep_mask = concat_ranges(run_lengths(np.append(True, ~overlaps))) % 2 == 0
            left_pos = left_pos[keep_mask]
            right_pos = right_pos[keep_mask]
        next_pos = self._after[right_pos]
        self._tokens[left_pos], self._after[left_pos] = rank, next_pos
        self._tokens[right_pos] = self._pending[right_pos] = self._pending[left_pos] = (
            _SENTINEL
        )
        has_next = next_pos != _SENTINEL
        self._before[next_pos[has_next]] = left_pos[has_next]
        prev_pos = self._before[left_pos]
        # Skip predecessors that were also merged in this step, since they are already indexed through left_pos.
        prev_pos[1:][prev_pos[1:] == left_pos[:-1]] = _SENTINEL
        self._post(
            np.concatenate([prev_pos[prev_pos != _SENTINEL], left_pos[has_next]])
        )

    def _post(self, positions: np.ndarray) -> None:
        """Add the mergeable pairs starting at these positions to the inverted index."""
        ranks = self._vocabulary.merged(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._pending[positions] = ranks
        mergeable = np.flatnonzero(ranks != _SENTINEL)
        if not len(mergeable):
            return
        order = mergeable[np.argsort(ranks[mergeable])]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._index:
                heapq.heappush(self._ranks, rank)
            self._index.setdefault(rank, []).append(positions[start:end])


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text as packed token ids."""
    word_chunks = [
        split_words(texts[row_slice], vocabulary.pattern)
        for row_slice in chunk_by_bytes(texts, CHUNK_BYTES)
    ]
    word_offsets = lengths_to_offsets(
        np.concatenate([np.diff(chunk.offsets) for chunk in word_chunks])
    )
    words = (
        pa.chunked_array([chunk.values for chunk in word_chunks])
        .dictionary_encode()
        .combine_chunks()
    )
    del word_chunks
    tokens = BpeMerger(words.dictionary, vocabulary).run().take(words.indices)
    offsets = pa.array(
        tokens.offsets.to_numpy()[word_offsets] * _TOKEN_ID_DTYPE.itemsize, pa.int32()
    )
    ids = tokens.values.to_numpy().astype(_TOKEN_ID_DTYPE)
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, offsets.buffers()[1], pa.py_buffer(ids)]
    )


def _decode(packed_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    def decode_row(ids: bytes) -> bytes:
        tokens = vocabulary.tokens.take(np.frombuffer(ids, _TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        return get_binary_buffers(tokens)[0].tobytes()

    return pa.array([decode_row(ids.as_py()) for ids in packed_ids], pa.binary())
