"""Score document quality with a conditional random field (CRF) that labels each line as good or bad.

Each line is represented by its shape features (character classes, word lengths, repetition) and those of the previous
and next lines. There are no lexical features, so one model covers all languages with space-delimited words.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordertide.llm.arrays import (
    RollingHash,
    chunk_by_bytes,
    concat_ranges,
    group_into_lists,
    run_start_mask,
    run_lengths,
    mix64,
    make_struct_array,
)
from ordertide.llm.characters import CharacterBatch, Words
from ordertide.llm.crf import SequenceBatch, Crf, fit_crf
from ordertide.llm.documents import CHUNK_BYTES, temp_column_name, with_arrow_columns
from ordertide.llm.samples import collect_examples

_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _EXCLAMATION, _SYMBOL = _KINDS = range(7)
# During training, every Nth document is appended to the previous sequence so that the CRF sees label transitions.
_SPLICE_INTERVAL = 8
# Cap length-dependent features so that lines far longer than any in the training data are still scored correctly.
_FULL_LINE_CHARACTERS = 400
_REPEAT_SPAN_WORDS = 64


def fit_quality_model(examples: DataFrame, bytes_per_label: int = 6 << 20) -> Crf:
    """Fit the CRF on a sample of ``examples``, which has ``text`` and ``label`` (1 for good, 0 for bad) columns.

    Lines inherit their document's label. A model trained without bad lines classifies every line as good.
    """
    sample = collect_examples(examples, bytes_per_label)
    batches = []
    for chunk in list(chunk_by_bytes(sample["text"], 4 * CHUNK_BYTES)) or [slice(0)]:
        lines = _LineFeatures(sample["text"][chunk])
        sequences = lines.chains(
            run_start_mask(lines.texts)
            & ((lines.texts % _SPLICE_INTERVAL > 0) | (lines.order == 0))
        )
        batches.append((sequences, sample["label"][chunk].to_numpy()[lines.texts] == 0))
    return fit_crf(batches)


def score_quality(docs: DataFrame, model: Crf) -> DataFrame:
    """Add ``quality`` and ``bad_lines``, the zero-based indices of lines that are more likely bad than good.

    Quality is the length-weighted mean probability that a line is good. Blank lines are skipped, and null, empty or
    blank texts score 0.

    Each row is scored independently on its full text, including duplicates and rows with a null ID. Existing columns
    with the output names are overwritten, other columns are preserved, and empty input returns an empty result.
    """
    return with_arrow_columns(
        docs,
        lambda texts: _score_texts(texts, model),
        "quality double, bad_lines array<long>",
    )


def filter_by_quality(docs: DataFrame, model: Crf, threshold: float = 0.7) -> DataFrame:
    """Return the rows with a quality score of at least ``threshold``, preserving the input schema."""
    score_col = temp_column_name()

    def score_batch(texts: pa.Array) -> pa.StructArray:
        return make_struct_array(
            **{score_col: _score_texts(texts, model).field("quality")}
        )

    return (
        with_arrow_columns(docs, score_batch, f"{score_col} double")
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


class _LineFeatures:
    """Feature matrix with one row per non-blank line in a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        characters = CharacterBatch(texts)
        ends = np.flatnonzero(characters.codes == ord("\n"))
        lengths = np.diff(ends, prepend=-1) - 1
        starts = ends - lengths
        char_classes = characters.mapped(_classify_character, np.uint8)
        bin_indices = (
            np.repeat(np.arange(len(ends)) * len(_KINDS), lengths + 1) + char_classes
        )
        class_counts = np.bincount(
            bin_indices, minlength=len(ends) * len(_KINDS)
        ).reshape(-1, len(_KINDS))
        non_blank = np.flatnonzero(class_counts[:, _SPACE] <= lengths)
        self.texts = characters.text_at(starts[non_blank])
        self.lengths = lengths[non_blank]
        self.numbers = (
            non_blank - np.searchsorted(starts, characters.offsets)[self.texts]
        )
        self.order = np.arange(len(non_blank))
        starts, ends = starts[non_blank], ends[non_blank]

        line_hashes = RollingHash(characters.codes).of(starts, ends) ^ mix64(
            self.texts.astype(np.uint64)
        )
        _, hash_indices, hash_counts = np.unique(
            line_hashes, return_inverse=True, return_counts=True
        )
        class_features = np.sqrt(
            class_counts[non_blank, _UPPER:] / (self.lengths[:, None] + 1)
        )
        shape_features = 2 * np.column_stack(
            [class_features, *_word_features(Words(characters), starts)]
        )
        last_char_idx = ends - 1 - (characters.codes[ends - 1] == ord("\r"))
        weak_features = np.column_stack(
            [
                char_classes[starts] == _UPPER,
                char_classes[last_char_idx] == _PUNCTUATION,
                1 - 1 / hash_counts[hash_indices],
            ]
        )
        # Shape is more informative on longer lines. Weak features can depend on one character, so they are scaled down.
        log_length = (
            np.log1p(np.minimum(self.lengths, _FULL_LINE_CHARACTERS))[:, None] / 2 - 2
        )
        self._features = np.hstack(
            [shape_features, shape_features * log_length, log_length, weak_features / 4]
        )

    def chains(self, is_first: np.ndarray) -> SequenceBatch:
        """Build sequences starting where ``is_first`` is true, combining each line's features with its neighbors'."""
        is_last = np.roll(is_first, -1)
        prev_features = np.roll(self._features, 1, axis=0) * ~is_first[:, None]
        next_features = np.roll(self._features, -1, axis=0) * ~is_last[:, None]
        # Scale down neighbor features so they are regularized more strongly and the line's own features dominate.
        return SequenceBatch.numeric(
            is_first,
            np.column_stack(
                [
                    self._features,
                    prev_features / 4,
                    next_features / 4,
                    is_first,
                    is_last,
                ]
            ),
        )


def _score_texts(texts: pa.Array, model: Crf) -> pa.StructArray:
    lines = _LineFeatures(texts)
    good_probs = 1 - model.marginals(lines.chains(run_start_mask(lines.texts)))
    good_length, total_length = (
        np.bincount(lines.texts, weights, len(texts))
        for weights in (good_probs * lines.lengths, lines.lengths)
    )
    is_bad = good_probs < 0.5
    return make_struct_array(
        # Round off floating-point noise that depends on which texts share a batch.
        quality=np.round(good_length / np.maximum(total_length, 1), 9),
        bad_lines=group_into_lists(
            pa.array(lines.numbers[is_bad]), lines.texts[is_bad], len(texts)
        ),
    )


def _word_features(words: Words, line_starts: np.ndarray) -> list[np.ndarray]:
    """Return each line's mean log word length and its fractions of short, locally and consecutively repeated words."""
    line_indices = np.searchsorted(line_starts, words.starts, "right") - 1
    lengths = words.ends - words.starts
    word_counts = np.maximum(np.bincount(line_indices, minlength=len(line_starts)), 1)
    span_indices = (
        concat_ranges(run_lengths(run_start_mask(line_indices))) // _REPEAT_SPAN_WORDS
    ).astype(np.uint64)
    line_word_keys = np.sort(
        line_indices << 32
        | (mix64(words.hashes + span_indices) >> np.uint64(32)).astype(np.int64)
    )
    features = (
        np.log(lengths),
        lengths <= 3,
        ~run_start_mask(line_word_keys),
        ~run_start_mask(line_indices, words.hashes),
    )
    return [
        np.bincount(line_indices, feature, len(line_starts)) / word_counts
        for feature in features
    ]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    if character in "!?":
        return _EXCLAMATION
    return (
        _PUNCTUATION if category[0] == "P" and character not in "#%&*@\\/_" else _SYMBOL
    )
