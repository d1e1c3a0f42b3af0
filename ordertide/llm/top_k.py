"""Exact top-k inner product search using distributed histogram selection.

The full score matrix is never stored or shuffled. For each block of queries, every task scores its candidates and
builds score histograms. The merged histograms locate the bin containing each query's k-th score, and later passes
subdivide that bin until it spans a single value. A final pass selects the candidates at or above that threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    lit,
    row_number,
    size,
    sqrt,
    transform,
)

from ordertide.llm.arrays import concat_ranges, run_start_mask, run_lengths
from ordertide.session import materialize, new_scratch_path

# Each query block is sent to every task, so cap its total number of vector components.
MAX_BLOCK_COMPONENTS = 1 << 22

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_SCORES_PER_STEP = 1 << 20
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = 2**61
_EXCLUDED_SCORE = -(2**62)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize ``embedding`` to integers as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Embeddings that are null or have a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    vector = transform(components, lambda x: floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_size: int = 8192,
    bins: int = 256,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns and rows with a null in either are ignored.
    A query never matches its own id, and ties are broken by the smaller id. Duplicate candidates are preserved; queries
    are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. Raises ``ValueError`` if
    scores could exceed 2**61. If either input is empty, so is the result.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1 and bins at least 2")
    spark = candidates.sparkSession
    candidates = materialize(_filter_valid_vectors(candidates))
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    (max_candidate_norm, _), (max_query_norm, dimensions) = _max_norm_and_dimensions(
        candidates
    ), _max_norm_and_dimensions(queries)
    # By Cauchy-Schwarz, scores are bounded by the product of the norms. The margin covers rounding error.
    score_bound = int(max_candidate_norm * max_query_norm * 1.000001) + 1
    if score_bound > _MAX_SCORE:
        raise ValueError("scores would not fit 64 bits; quantize with a smaller scale")

    results_path = new_scratch_path(spark, "top-k")
    spark.createDataFrame([], _RESULT_SCHEMA).limit(0).write.parquet(results_path)
    queries_per_block = max(
        1, min(block_size, MAX_BLOCK_COMPONENTS // max(dimensions, 1))
    )
    remaining = queries
    while len(rows := remaining.orderBy("vec_id").limit(queries_per_block).toArrow()):
        vectors = _to_matrix(rows["vector"].combine_chunks(), dimensions)
        block = _QueryBlock(
            rows["vec_id"].to_numpy(),
            vectors.astype(float) if score_bound < _MAX_EXACT_DOUBLE_INT else vectors,
        )
        _select_top_k(
            candidates,
            block,
            _find_kth_scores(candidates, block, k, score_bound, bins),
            k,
        ).write.parquet(results_path, "append")
        remaining = queries.filter(col("vec_id") > int(block.ids[-1]))
    return spark.read.schema(_RESULT_SCHEMA).parquet(results_path)


@dataclass(frozen=True)
class _QueryBlock:
    ids: np.ndarray
    vectors: np.ndarray

    def scores(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sorted ids and the score matrix (one row per query) for each chunk of candidates."""
        chunk_size = max(1, _SCORES_PER_STEP // max(self.vectors.shape))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                rows = batch.slice(start, chunk_size).sort_by("vec_id")
                ids = rows["vec_id"].to_numpy()
                vectors = _to_matrix(rows["vector"], self.vectors.shape[1])
                scores = (self.vectors @ vectors.T.astype(self.vectors.dtype)).astype(
                    np.int64
                )
                scores[self.ids[:, None] == ids] = _EXCLUDED_SCORE
                yield ids, scores


def _find_kth_scores(
    candidates: DataFrame, block: _QueryBlock, k: int, score_bound: int, bins: int
) -> np.ndarray:
    """Return each query's k-th highest score, or ``-score_bound`` if it has fewer than k candidates."""
    lows = np.full(len(block.ids), -score_bound)
    width = 2 * score_bound + 1
    bin_desc_window = Window.partitionBy("query").orderBy(desc("bin"))
    while width > 1:
        width = -(-width // bins)
        build_histograms = partial(
            _build_score_histograms,
            block=block,
            lows=lows.copy(),
            width=width,
            bins=bins,
            k=k,
        )
        partial_counts = candidates.mapInArrow(
            build_histograms, "query long, bin long, count long"
        )
        counts = partial_counts.groupBy("query", "bin").agg(
            F.sum("count").alias("count")
        )
        eligible_bins = counts.withColumn(
            "reaching", F.sum("count").over(bin_desc_window)
        ).filter(col("reaching") >= k)
        kth_bins = (
            eligible_bins.groupBy("query").agg(F.max("bin").alias("bin")).toArrow()
        )
        lows[kth_bins["query"].to_numpy()] += kth_bins["bin"].to_numpy() * width
    return lows


def _build_score_histograms(
    batches: Iterator[pa.RecordBatch],
    block: _QueryBlock,
    lows: np.ndarray,
    width: int,
    bins: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's score ``count`` per ``query`` and ``bin``. Bins start at ``lows`` and end in an overflow bin.

    Once k local scores fall in or above a bin, the global k-th score does too. From then on only higher bins can
    change which bin contains that score, so only they are counted.
    """
    counts = np.zeros((len(lows), bins + 1), np.int64)
    cutoffs = lows
    for step, (_, scores) in enumerate(block.scores(batches), 1):
        query_idx, candidate_idx = _nonzero_indices(scores >= cutoffs[:, None])
        bin_idx = np.minimum(
            (scores[query_idx, candidate_idx] - lows[query_idx]) // width, bins
        )
        np.add.at(counts.reshape(-1), query_idx * (bins + 1) + bin_idx, 1)
        # The cutoffs rise more slowly over time, so only recompute them when the step count is a power of two.
        if step.bit_count() == 1:
            cutoffs = lows + _count_bins_reaching_k(counts, k) * width
    query_idx, bin_idx = _nonzero_indices(
        (counts > 0)
        & (np.arange(bins + 1) >= _count_bins_reaching_k(counts, k)[:, None] - 1)
    )
    yield pa.record_batch(
        {"query": query_idx, "bin": bin_idx, "count": counts[query_idx, bin_idx]}
    )


def _count_bins_reaching_k(counts: np.ndarray, k: int) -> np.ndarray:
    """Return, per query, the number of bins with at least k scores in or above them."""
    return (counts[:, ::-1].cumsum(axis=1) >= k).sum(axis=1)


def _select_top_k(
    candidates: DataFrame, block: _QueryBlock, thresholds: np.ndarray, k: int
) -> DataFrame:
    prune = partial(_prune_candidates, block=block, thresholds=thresholds, k=k)
    pruned_candidates = candidates.mapInArrow(
        prune, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return pruned_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _prune_candidates(
    batches: Iterator[pa.RecordBatch],
    block: _QueryBlock,
    thresholds: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's possible top-k rows: those above each query's threshold, plus the k smallest ids tied at it."""

    def to_record_batch(
        query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"query_id": block.ids[query_idx], "vec_id": ids, "score": scores}
        )

    tied_queries = tied_ids = np.empty(0, np.int64)
    max_tied_ids = np.full(len(thresholds), np.iinfo(np.int64).max)
    for ids, scores in block.scores(batches):
        query_idx, candidate_idx = _nonzero_indices(scores > thresholds[:, None])
        if len(query_idx):
            yield to_record_batch(
                query_idx, ids[candidate_idx], scores[query_idx, candidate_idx]
            )
        query_idx, candidate_idx = _nonzero_indices(
            (scores == thresholds[:, None]) & (ids <= max_tied_ids[:, None])
        )
        if len(query_idx):
            tied_queries = np.append(tied_queries, query_idx)
            tied_ids = np.append(tied_ids, ids[candidate_idx])
            order = np.lexsort((tied_ids, tied_queries))
            ranks = concat_ranges(run_lengths(run_start_mask(tied_queries[order])))
            kth_idx = order[ranks == k - 1]
            top_k_idx = order[ranks < k]
            max_tied_ids[tied_queries[kth_idx]] = tied_ids[kth_idx]
            tied_queries = tied_queries[top_k_idx]
            tied_ids = tied_ids[top_k_idx]
    yield to_record_batch(tied_queries, tied_ids, thresholds[tied_queries])


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true cells. For sparse masks, NumPy is much faster on a flat array."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return vectors.filter(is_valid).select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _max_norm_and_dimensions(vectors: DataFrame) -> tuple[float, int]:
    """Return the maximum L2 norm and the maximum number of dimensions."""
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    max_norm, dimensions = vectors.agg(F.max(norm), F.max(size("vector"))).first()
    return max_norm or 0.0, dimensions or 0


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to the query dimensions, beyond which every product is zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    has_value = np.arange(max(dimensions, lengths.max())) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]
