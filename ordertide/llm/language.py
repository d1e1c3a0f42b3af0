"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as a normalized TF-IDF vector of hashed character n-grams. Each language's examples are
clustered so that different scripts and styles get separate centroids. A text is assigned the language of the centroid
with the highest cosine similarity, unless its distance to that centroid exceeds a threshold.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct

from ordertide.llm.arrays import (
    run_start_mask,
    run_lengths,
    split_batches_by_bytes,
    make_struct_array,
)
from ordertide.llm.characters import CharacterBatch
from ordertide.llm.documents import CHUNK_BYTES, text_to_bytes, with_arrow_columns
from ordertide.llm.samples import sample_labelled_texts

UNDETERMINED_LANGUAGE = "und"
# Centroids are serialized to every task and take 256 KB each.
MAX_CENTROIDS = 1024

_MAX_NGRAM_LENGTH = 3
_DIMENSION_BITS = 16
_DIMENSIONS = 1 << _DIMENSION_BITS
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class LanguageModel:
    """N-gram IDF weights, plus each centroid's language, unit vector and cosine distance threshold (``reaches``)."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reaches: np.ndarray


def fit_language_model(
    docs: DataFrame,
    centroids: int = 4,
    examples_per_language: int = 1000,
    coverage: float = 0.995,
) -> LanguageModel:
    """Fit a model on the rows of ``docs`` (``doc_id``, ``text``, ``lang``) that have a non-null language.

    Document frequencies use all labelled rows. Centroids are fitted on a sample of ``examples_per_language`` times the
    number of languages. A language's threshold is the ``coverage`` quantile of its examples' nearest-centroid distances.
    """
    labelled = docs.select(
        "doc_id", text_to_bytes().alias("text"), col("lang").alias("label")
    ).dropna(subset="label")
    num_docs, num_languages = labelled.agg(count("*"), countDistinct("label")).first()
    if num_languages * centroids > MAX_CENTROIDS:
        raise ValueError(
            f"{num_languages} languages with {centroids} centroids each exceed {MAX_CENTROIDS} centroids"
        )
    partial_counts = labelled.select("text").mapInArrow(
        _count_document_frequencies, "ngram long, texts long"
    )
    doc_counts = (
        partial_counts.groupBy("ngram").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.bincount(
        doc_counts["ngram"].to_numpy(), doc_counts["texts"].to_numpy(), _DIMENSIONS
    )
    idf = (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        batches = split_batches_by_bytes(
            examples.sort_by("text").combine_chunks().to_batches(), "text", CHUNK_BYTES
        )
        means, distances = _spherical_k_means(
            [_TfidfVectors(batch["text"], idf) for batch in batches], centroids
        )
        threshold = (
            float(np.quantile(distances, coverage, method="higher"))
            if len(means)
            else 0.0
        )
        rows = [
            {"language": examples["label"][0], "centroid": mean, "reach": threshold}
            for mean in means
        ]
        schema = pa.schema(
            {
                "language": pa.string(),
                "centroid": pa.list_(pa.float32()),
                "reach": pa.float64(),
            }
        )
        return pa.Table.from_pylist(rows, schema)

    sample = sample_labelled_texts(
        labelled,
        labelled.drop("text"),
        num_languages * examples_per_language,
        balanced=True,
    )
    fitted = sample.groupBy("label").applyInArrow(
        fit_centroids, "language string, centroid array<float>, reach double"
    )
    table = fitted.toArrow().sort_by("language")
    centroid_matrix = (
        table["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, _DIMENSIONS)
    )
    return LanguageModel(
        idf, table["language"].to_pylist(), centroid_matrix, table["reach"].to_numpy()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_distance_threshold: float = 0.5
) -> DataFrame:
    """Add ``nearest_language``, its cosine ``similarity``, and the predicted ``language``.

    ``language`` is "und" if the cosine distance exceeds both the language's threshold and ``min_distance_threshold``.
    If the text is null or has no letters, or the model has no languages, both language columns are "und" and the
    similarity is 0. Ties are broken by language name.

    Each row is classified independently on its full text, including duplicates and rows with a null id. Existing
    columns with the output names are overwritten, other columns pass through, and empty input yields empty output.
    """
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    min_similarities = np.append(
        1 - np.maximum(model.reaches, min_distance_threshold), 0
    )
    idf = model.idf
    centroids_t = np.column_stack(
        [model.centroids.T, np.zeros(_DIMENSIONS, np.float32)]
    ).copy("C")

    def predict(texts: pa.Array) -> pa.StructArray:
        vectors = _TfidfVectors(texts, idf)
        cosines = vectors.times(centroids_t)
        nearest = np.where(vectors.lettered, cosines.argmax(axis=1), len(labels) - 1)
        similarity = np.round(
            np.minimum(cosines[np.arange(len(texts)), nearest].astype(float), 1), 6
        )
        predicted = np.where(
            similarity >= min_similarities[nearest], nearest, len(labels) - 1
        )
        return make_struct_array(
            language=labels.take(predicted),
            nearest_language=labels.take(nearest),
            similarity=similarity,
        )

    return with_arrow_columns(
        docs, predict, "language string, nearest_language string, similarity double"
    )


class _TfidfVectors:
    """Sparse, L2-normalized TF-IDF vectors for a batch. Texts without letters are empty and have ``lettered`` false."""

    def __init__(self, texts: pa.Array, idf: np.ndarray) -> None:
        self.texts, self.ngrams, counts = _count_ngrams(texts)
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[self.ngrams]
        norms = np.sqrt(np.bincount(self.texts, np.square(weights), len(texts))).astype(
            np.float32
        )
        self.weights = weights / norms[self.texts]
        self.lettered = norms > 0

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the vectors by a dense matrix with one row per n-gram."""
        bounds = np.searchsorted(self.texts, np.arange(len(self.lettered) + 1)).tolist()
        text_spans = map(slice, bounds, bounds[1:])
        return np.array(
            [
                self.weights[span] @ matrix.take(self.ngrams[span], axis=0)
                for span in text_spans
            ]
        )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of text index, n-gram hash and count, ignoring case and treating any word separator as a space."""
    characters = CharacterBatch(texts)
    letters = characters.mapped(
        lambda c: ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0,
        np.uint32,
    )
    has_letters = np.logical_or.reduceat(
        characters.mapped(str.isalpha, bool), characters.offsets[:-1]
    )
    key_type = np.uint32 if len(texts) <= 1 << (32 - _DIMENSION_BITS) else np.uint64
    text_prefixes = np.repeat(
        np.arange(len(texts), dtype=key_type) << _DIMENSION_BITS,
        np.diff(characters.offsets),
    )

    # Each text's trailing space doubles as the next text's leading space. N-grams may not contain interior spaces.
    letters = np.append(np.uint32(0), letters)
    text_prefixes = np.append(text_prefixes, text_prefixes[-1])
    hashes = np.zeros_like(letters)
    is_valid = letters > 0
    keys = []
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes[: len(letters) - size + 1] + letters[size - 1 :] + np.uint32(1)
        ) * np.uint32(0x9E3779B1)
        if size > 1:
            is_valid = (
                is_valid[:-1] | is_valid[1:]
                if size == 2
                else is_valid[:-1] & (letters[size - 2 : -1] > 0)
            )
        keys.append(
            (text_prefixes[: len(hashes)] | hashes >> (32 - _DIMENSION_BITS))[is_valid]
        )
    keys = np.sort(np.concatenate(keys))
    is_run_start = run_start_mask(keys)
    unique_keys = keys[is_run_start].astype(np.intp)
    mask = has_letters[unique_keys >> _DIMENSION_BITS]
    return (
        unique_keys[mask] >> _DIMENSION_BITS,
        unique_keys[mask] & (_DIMENSIONS - 1),
        run_lengths(is_run_start)[mask],
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frequencies = np.zeros(_DIMENSIONS, np.int64)
    for batch in split_batches_by_bytes(batches, "text", CHUNK_BYTES):
        frequencies += np.bincount(
            _count_ngrams(batch["text"])[1], minlength=_DIMENSIONS
        )
    ngrams = np.flatnonzero(frequencies)
    yield pa.record_batch({"ngram": ngrams, "texts": frequencies[ngrams]})


def _spherical_k_means(
    batches: list[_TfidfVectors], num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``num_clusters`` unit centroids (round-robin initialization) and each text's distance to the nearest."""
    sizes = [len(batch.lettered) for batch in batches]
    assignments = np.split(np.arange(sum(sizes)) % num_clusters, np.cumsum(sizes)[:-1])
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros(num_clusters * _DIMENSIONS, np.float32)
        for batch, cluster_ids in zip(batches, assignments):
            np.add.at(
                sums,
                cluster_ids[batch.texts] * _DIMENSIONS + batch.ngrams,
                batch.weights,
            )
        sums = sums.reshape(num_clusters, _DIMENSIONS)
        sums = sums[sums.any(axis=1)]
        if not len(sums):
            return sums, np.empty(0)
        means = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        centroids_t = means.T.copy()
        cosines = [batch.times(centroids_t) for batch in batches]
        assignments = [scores.argmax(axis=1) for scores in cosines]
    return means, 1 - np.concatenate(
        [scores.max(axis=1)[batch.lettered] for batch, scores in zip(batches, cosines)]
    )
