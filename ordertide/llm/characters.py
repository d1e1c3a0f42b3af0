"""Text batches stored as flat code point arrays, used for feature extraction by the text models."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ordertide.llm.arrays import RollingHash, lengths_to_offsets


class CharacterBatch:
    """Concatenated UTF-8 texts, each terminated by a newline. Malformed bytes are replaced with U+FFFD."""

    def __init__(self, texts: pa.Array) -> None:
        terminated_texts = [
            text.decode(errors="replace") + "\n" for text in texts.to_pylist()
        ]
        self.count = len(terminated_texts)
        self.offsets = lengths_to_offsets([len(text) for text in terminated_texts])
        self.codes = np.frombuffer(
            "".join(terminated_texts).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self.codes)).tolist()

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup_table = np.zeros(max(self._alphabet, default=0) + 1, dtype)
        lookup_table[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup_table[self.codes]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be in ascending order."""
        return np.repeat(
            np.arange(self.count), np.diff(np.searchsorted(positions, self.offsets))
        )


class Words:
    """The words (runs of letters, combining marks and digits) in a batch of texts, with case-insensitive hashes."""

    def __init__(self, characters: CharacterBatch) -> None:
        is_word_char = characters.mapped(
            lambda character: unicodedata.category(character)[0] in "LMN", bool
        )
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.texts = characters.text_at(self.starts)
        self._text_offsets = characters.offsets
        self._spans = RollingHash(
            characters.mapped(lambda character: ord(character.lower()[0]), np.uint32)
        )
        self.hashes = self._spans.of(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def stems(self, length: int) -> np.ndarray:
        """Return hashes of each word's first ``length`` characters, distinct from whole-word hashes."""
        return ~self._spans.of(self.starts, np.minimum(self.ends, self.starts + length))

    def extents(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets, within each text, of spans ``first_word`` through ``last_word``."""
        text_starts = self._text_offsets[self.texts[first_word]]
        return self.starts[first_word] - text_starts, self.ends[last_word] - text_starts
