"""Pre-tokenization for byte-pair encoding (BPE): split texts into the words within which merges are applied."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ordertide.llm.arrays import lengths_to_offsets, run_start_mask

# The standard (GPT-2) byte-level BPE pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contraction suffixes in SPLIT_PATTERN, without the apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _SPACE, _SIGN = range(4)


def split_words(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the matches of ``pattern`` in each UTF-8 text, as bytes. Malformed bytes are replaced with U+FFFD.

    The default pattern uses a vectorized implementation, which is several times faster and classifies letters and
    numbers with Arrow's Unicode tables. Any other pattern falls back to the ``regex`` module.
    """
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    if pattern != SPLIT_PATTERN:
        find_matches = regex.compile(pattern).finditer
        return pa.array(
            [
                [match[0] for match in find_matches(text) if match[0]]
                for text in decoded
            ],
            pa.list_(pa.binary()),
        )
    joined = "".join(decoded)
    text_offsets = lengths_to_offsets([len(text) for text in decoded])
    word_offsets = _find_word_boundaries(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
    )
    data = joined.encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[word_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def _find_word_boundaries(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the code point offsets where ``SPLIT_PATTERN`` matches start in concatenated texts, plus the end offset."""
    char_classes = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_word_start = np.append(run_start_mask(char_classes), True) | is_text_start
    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")
    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return np.flatnonzero(is_word_start)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    alphabet = np.flatnonzero(counts)
    characters = pa.array(map(chr, alphabet.tolist()), pa.string())
    predicates = pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space
    is_letter, is_number, is_space = (
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    )
    # Arrow treats the four ASCII separator characters as whitespace, but Unicode does not.
    is_separator = (alphabet >= 0x1C) & (alphabet <= 0x1F)
    lookup_table = np.zeros(len(counts), np.uint8)
    lookup_table[alphabet] = np.select(
        [is_letter, is_number, is_space & ~is_separator],
        [_LETTER, _NUMBER, _SPACE],
        _SIGN,
    )
    return lookup_table[code_points]
