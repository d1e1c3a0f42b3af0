"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on word-level labels. When only document-level labels are available, ``label_spans`` derives weak
span labels from them. A document's score combines its word marginals with its length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    countDistinct,
    greatest,
    length,
    lit,
    log,
    mode,
    xxhash64,
)

from ordertide.llm.arrays import (
    chunk_by_bytes,
    group_into_lists,
    run_start_mask,
    split_batches_by_bytes,
    make_struct_array,
)
from ordertide.llm.characters import CharacterBatch, Words
from ordertide.llm.crf import SequenceBatch, Crf, fit_crf
from ordertide.llm.documents import CHUNK_BYTES, text_to_bytes, with_arrow_columns
from ordertide.llm.samples import MAX_EXAMPLES, collect_examples
from ordertide.session import materialize

_STEM_CHARACTERS = 5
_PASSAGE_WORDS = 100
_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Tagger:
    """A word-level CRF and its vocabulary of ``terms`` (word and stem hashes)."""

    terms: pd.Index
    field: Crf

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability that each word is toxic."""
        return self.field.marginals(_build_sequences(words, self.terms))


@dataclass(frozen=True)
class ToxicityModel:
    """A tagger and the logistic regression (a CRF over length-1 sequences) that maps its marginals to a score."""

    tagger: Tagger
    calibration: Crf


def label_spans(examples: DataFrame, max_terms: int = 20_000) -> DataFrame:
    """Add weakly labelled ``spans`` to examples (``text``, ``label``). Only toxic examples (label 1) get any spans.

    A word is labelled toxic if it or its stem is among the ``max_terms`` terms most associated with toxic texts.
    """
    toxic_terms = _find_toxic_terms(examples, max_terms)

    def find_toxic_spans(texts: pa.Array) -> pa.StructArray:
        words = Words(CharacterBatch(texts))
        is_toxic = (toxic_terms.get_indexer(words.hashes) >= 0) | (
            toxic_terms.get_indexer(words.stems(_STEM_CHARACTERS)) >= 0
        )
        return make_struct_array(spans=_spans(words, is_toxic, len(texts)))

    toxic_examples = with_arrow_columns(
        examples.where("label = 1"), find_toxic_spans, _SPANS_SCHEMA
    )
    return materialize(
        toxic_examples.unionByName(
            examples.where("label = 0").withColumn("spans", array())
        )
    )


def fit_toxicity_model(
    examples: DataFrame, bytes_per_label: int = 4 << 20, max_rows: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on ``examples`` with ``text``, ``label`` and toxic ``spans`` (``start``, ``end`` character offsets).

    The tagger trains on up to ``bytes_per_label`` per label and the calibration model on up to ``max_rows`` examples.
    A model trained without toxic examples scores every text 0.
    """
    tagger = _fit_tagger(collect_examples(examples, bytes_per_label, max_rows))

    def extract_features(texts: pa.Array) -> pa.StructArray:
        words = Words(CharacterBatch(texts))
        return make_struct_array(
            **_aggregate_marginals(words, tagger.marginals(words), len(texts))
        )

    features = with_arrow_columns(
        examples.dropna(subset="label"),
        extract_features,
        "total double, peak double, size double",
    )
    features = features.select(
        "label", "total", "peak", "size", xxhash64("text", "label").alias("draw")
    )
    sample = features.orderBy("draw").limit(max_rows).toArrow().to_pandas()
    documents = SequenceBatch.numeric(
        np.ones(len(sample), bool), sample[["total", "peak", "size"]].to_numpy()
    )
    return ToxicityModel(
        tagger, fit_crf([(documents, sample["label"].to_numpy() == 1)], l2=0.1)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``spans``, the runs of words with a toxic probability above 0.5.

    ``start`` and ``end`` are zero-based character offsets, end-exclusive. A null text or one with no words scores 0.

    Each row is scored independently on its full text, including duplicates and rows with a null id. Existing columns
    with the output names are overwritten, other columns pass through, and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        words = Words(CharacterBatch(texts))
        marginals = model.tagger.marginals(words)
        features = _aggregate_marginals(words, marginals, len(texts))
        documents = SequenceBatch.numeric(
            np.ones(len(texts), bool), np.column_stack(list(features.values()))
        )
        has_words = np.bincount(words.texts, minlength=len(texts)) > 0
        # Round because the trailing digits would otherwise depend on which texts share a batch.
        scores = np.round(model.calibration.marginals(documents) * has_words, 8)
        return make_struct_array(
            toxicity=scores, spans=_spans(words, marginals > 0.5, len(texts))
        )

    return with_arrow_columns(docs, score_batch, f"toxicity double, {_SPANS_SCHEMA}")


def _build_sequences(words: Words, terms: pd.Index) -> SequenceBatch:
    """Build each word's indicator features: the word, its stem, the previous word and the next word."""
    is_first = run_start_mask(words.texts)
    word_ids, stem_ids = (
        terms.get_indexer(hashes) + 1
        for hashes in (words.hashes, words.stems(_STEM_CHARACTERS))
    )
    prev_ids = np.roll(word_ids, 1) * ~is_first
    next_ids = np.roll(word_ids * ~is_first, -1)
    context_ids = prev_ids + len(terms) * (prev_ids > 0), next_ids + 2 * len(terms) * (
        next_ids > 0
    )
    return SequenceBatch(
        is_first,
        np.column_stack([is_first, np.roll(is_first, -1)]),
        np.array([word_ids, stem_ids, *context_ids], np.int32).T,
    )


def _fit_tagger(sample: pa.RecordBatch) -> Tagger:
    def iter_labelled_words() -> Iterator[tuple[Words, np.ndarray]]:
        for rows in list(chunk_by_bytes(sample["text"], CHUNK_BYTES)) or [slice(0)]:
            characters, spans = (
                CharacterBatch(sample["text"][rows]),
                sample["spans"][rows],
            )
            words = Words(characters)
            text_offsets = np.repeat(
                characters.offsets[:-1],
                pc.list_value_length(spans).fill_null(0).to_numpy(),
            )
            starts, ends = (
                np.sort(text_offsets + spans.flatten().field(name).to_numpy())
                for name in ("start", "end")
            )
            yield words, np.searchsorted(starts, words.ends) > np.searchsorted(
                ends, words.starts, "right"
            )

    # Only terms labelled toxic at least once get weights. All other terms fall back to the bias.
    toxic_hashes = [
        np.append(words.hashes[is_toxic], words.stems(_STEM_CHARACTERS)[is_toxic])
        for words, is_toxic in iter_labelled_words()
    ]
    terms = pd.Index(np.unique(np.concatenate(toxic_hashes)))
    batches = [
        (_build_sequences(words, terms), is_toxic)
        for words, is_toxic in iter_labelled_words()
    ]
    return Tagger(
        terms, fit_crf(batches, indicators=3 * len(terms) + 1, l2=0.05, iterations=40)
    )


def _aggregate_marginals(
    words: Words, marginals: np.ndarray, num_texts: int
) -> dict[str, np.ndarray]:
    """Return log-scaled features per text: expected toxic words overall and in the worst passage, and passage count.

    Every text counts as at least one passage, so short texts do not get an inflated toxicity density.
    """
    prefix_sums = np.append(0, np.cumsum(marginals))
    word_counts = np.bincount(words.texts, minlength=num_texts)
    passage_ends = np.minimum(
        np.arange(len(words)) + _PASSAGE_WORDS, np.cumsum(word_counts)[words.texts]
    )
    peaks = np.zeros(num_texts)
    np.maximum.at(peaks, words.texts, prefix_sums[passage_ends] - prefix_sums[:-1])
    totals = np.bincount(words.texts, marginals, num_texts)
    return {
        "total": np.log1p(totals),
        "peak": np.log1p(peaks),
        "size": np.log(np.maximum(word_counts / _PASSAGE_WORDS, 1)),
    }


def _spans(words: Words, is_toxic: np.ndarray, num_texts: int) -> pa.ListArray:
    is_run_start = run_start_mask(words.texts, is_toxic)
    first = np.flatnonzero(is_run_start & is_toxic)
    last = np.flatnonzero(np.roll(is_run_start, -1) & is_toxic)
    starts, ends = words.extents(first, last)
    return group_into_lists(
        make_struct_array(start=starts, end=ends), words.texts[first], num_texts
    )


def _find_toxic_terms(examples: DataFrame, max_terms: int) -> pd.Index:
    """Return terms that occur mostly in toxic texts and pass a likelihood-ratio test corrected for multiple testing."""
    examples = examples.select(text_to_bytes().alias("text"), "label")
    occurrences = examples.where("label = 1").mapInArrow(
        _emit_term_contexts, "term long, before long, after long"
    )
    # Count occurrences that share a neighbour once, or near-duplicates of one toxic text would flag all of its words.
    by_left_context = occurrences.groupBy("term", "before").agg(
        mode("after", deterministic=True).alias("after")
    )
    toxic_counts = materialize(
        by_left_context.groupBy("term").agg(countDistinct("after").alias("toxic"))
    )
    clean_counts = examples.where("label = 0").mapInArrow(
        _count_terms, "term long, clean long"
    )
    term_counts = toxic_counts.join(
        clean_counts.groupBy("term").agg(F.sum("clean").alias("clean")), "term", "left"
    ).fillna(0)

    text_length = length("text")
    toxic_prior = (
        examples.agg(
            (F.sum(text_length * col("label")) + 1) / (F.sum(text_length) + 2)
        ).first()[0]
        or 0.5
    )
    total = col("toxic") + col("clean")
    log_likelihood_ratio = sum(
        col(name) * log(greatest(name, lit(1)) / (total * prior))
        for name, prior in (("toxic", toxic_prior), ("clean", 1 - toxic_prior))
    )
    significant_terms = term_counts.where(
        (col("toxic") / total > (1 + toxic_prior) / 2)
        & (log_likelihood_ratio > math.log1p(toxic_counts.count()))
    )
    top_terms = significant_terms.orderBy(log_likelihood_ratio.desc(), "term").limit(
        max_terms
    )
    return pd.Index(top_terms.toArrow()["term"].to_numpy().view(np.uint64))


def _term_hashes(words: Words) -> np.ndarray:
    return np.append(words.hashes, words.stems(_STEM_CHARACTERS)).view(np.int64)


def _emit_term_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", CHUNK_BYTES):
        words = Words(CharacterBatch(batch["text"]))
        hashes = words.hashes.view(np.int64)
        is_first = run_start_mask(words.texts)
        prev_hashes = np.roll(hashes, 1) * ~is_first
        next_hashes = np.roll(hashes * ~is_first, -1)
        yield pa.record_batch(
            {
                "term": _term_hashes(words),
                "before": np.tile(prev_hashes, 2),
                "after": np.tile(next_hashes, 2),
            }
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", 16 * CHUNK_BYTES):
        terms, counts = np.unique(
            _term_hashes(Words(CharacterBatch(batch["text"]))), return_counts=True
        )
        yield pa.record_batch({"term": terms, "clean": counts})
