"""Suffix-array deduplication: find and remove substrings that repeat anywhere in a corpus.

``excerpts`` partitions the suffixes at which a repeat can start, ``suffix_array`` sorts and scans each partition,
and this module joins the results back to the documents.

Texts are processed as UTF-8 bytes and repeats never cross document boundaries. "Earlier" means a smaller ``doc_id``, or
a smaller offset in the same document. Null IDs sort last, and different texts with the same ID are ordered by hash.
Rows with the same ID and text are treated as one document and do not count as repeats of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    nullif,
    struct,
)

from ordertide.llm.arrays import (
    binary_slices,
    chunk_by_bytes,
    get_binary_buffers,
    group_into_lists,
    lengths_to_offsets,
    run_start_mask,
    make_struct_array,
    rebatch_by_key,
)
from ordertide.llm.documents import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    materialize_to_staging,
    text_to_bytes,
    temp_column_name,
)
from ordertide.llm.excerpts import MAX_ID, document_key, find_excerpts
from ordertide.llm.suffix_array import EnhancedSuffixArray
from ordertide.operators.joins import salted_join

# Batches of (suffix array indices, output columns for those entries).
_OccurrenceBatches = Iterator[tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]]
_CONTENT_COLUMNS = ("key", "content", "before", "windows", "data")
_REMOVAL_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def maximal_repeats(
    docs: DataFrame, min_bytes: int = 100, hot_key_threshold: int = 1000
) -> DataFrame:
    """Find all occurrences of every maximal repeat of at least ``min_bytes`` bytes.

    Returns ``repeat_id`` (the SHA-256 of its bytes), ``length``, ``doc_id`` and ``start``. To bound the work per
    task, a repeat is reported as a chain of overlapping repeats covering the same bytes if it has more than
    ``hot_key_threshold`` copies, spans many points where copies diverge, or crosses a 32 kB boundary in its document.
    If a passage has more than ``hot_key_threshold`` variants, the copies of each variant form one repeat, and the first
    copy represents them in repeats shared with other variants.
    """
    occurrences = _find_occurrences(
        docs,
        min_bytes,
        hot_key_threshold,
        _all_occurrences,
        "length long, repeat_id string",
    )
    return occurrences.select(
        "repeat_id", "length", nullif("doc_id", lit(MAX_ID)).alias("doc_id"), "start"
    ).distinct()


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, hot_key_threshold: int = 1000
) -> DataFrame:
    """Remove all but the first occurrence of every repeat of at least ``min_bytes`` bytes, including overlapping ones.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the merged byte ranges that were removed) and ``kept`` (the remaining
    bytes, which may start or end inside a multi-byte character). The result does not depend on ``hot_key_threshold``.
    Null text is treated as empty. Existing columns with the output names are overwritten, other columns are preserved,
    and empty input returns an empty result.
    """
    duplicates = _find_occurrences(
        docs, min_bytes, hot_key_threshold, _later_occurrences, "length long"
    )
    key_col = temp_column_name()
    spans_col = temp_column_name()
    result_col = temp_column_name()
    span = struct("start", (col("start") + col("length")).alias("end"))
    spans_by_doc = duplicates.groupBy(struct("doc_id", "version").alias(key_col)).agg(
        collect_list(span).alias(spans_col)
    )
    keyed_docs = docs.withColumn(key_col, struct(*document_key()))
    joined = salted_join(
        keyed_docs,
        materialize_to_staging(spans_by_doc, "repeat-spans"),
        [key_col],
        "left",
    )
    remove_spans_udf = arrow_udf(_remove_spans, _REMOVAL_SCHEMA).asNondeterministic()
    result_df = joined.withColumn(
        result_col, remove_spans_udf(text_to_bytes(), coalesce(spans_col, F.array()))
    )
    output_columns = {
        name: col(result_col)[name]
        for name in result_df.schema[result_col].dataType.names
    }
    return result_df.withColumns(output_columns).drop(key_col, spans_col, result_col)


def _find_occurrences(
    docs: DataFrame,
    width: int,
    hot_key_threshold: int,
    extract_fn: Callable[[EnhancedSuffixArray], _OccurrenceBatches],
    extra_schema: str,
) -> DataFrame:
    """Apply ``extract_fn`` to each suffix array and return the occurrences with ``doc_id``, ``version`` and ``start``."""
    if width < 1:
        raise ValueError("min_bytes must be positive")
    limit_arrow_batch_size(docs.sparkSession)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "key"):
            for chunk in chunk_by_bytes(
                batch["data"], CHUNK_BYTES, run_start_mask(batch["key"].to_numpy())
            ):
                array = EnhancedSuffixArray(batch[chunk], width)
                base_columns = {
                    name: array.column(name)
                    for name in ("key", "content", "doc_id", "version", "start")
                }
                base_columns |= {"later": array.later, "shift": array.shifts}
                for indices, extra_columns in extract_fn(array):
                    yield pa.record_batch(
                        {name: values[indices] for name, values in base_columns.items()}
                        | extra_columns
                    )

    location = struct("doc_id", "version", "start")
    excerpts = find_excerpts(docs, width, hot_key_threshold)
    counted = excerpts.withColumns({"copies": lit(1), "first": location})
    # Pre-aggregate duplicates of hot keys before repartitioning by key. Other keys have too few duplicates to need it.
    partitioned = counted.filter("NOT crowded").select(
        *_CONTENT_COLUMNS, "copies", "first"
    )
    partitioned = partitioned.unionByName(
        _merge_duplicate_excerpts(counted.filter("crowded"))
    ).repartition("key")
    sorted_excerpts = (
        _merge_duplicate_excerpts(partitioned)
        .select("*", "first.*")
        .drop("first")
        .sortWithinPartitions("key")
    )
    schema = f"key long, content long, doc_id long, version long, start long, later boolean, shift long, {extra_schema}"
    occurrences = materialize_to_staging(
        sorted_excerpts.mapInArrow(scan_partition, schema), "repeats"
    )

    copy_matches = (
        occurrences.filter("later")
        .withColumn("first", location)
        .drop("doc_id", "version", "start")
    )
    copy_locations = excerpts.select("key", "content", "doc_id", "version", "start")
    copy_occurrences = (
        salted_join(copy_locations, copy_matches, ["key", "content"])
        .filter(location != col("first"))
        .drop("first")
    )
    return (
        occurrences.filter("NOT later")
        .unionByName(copy_occurrences)
        .withColumn("start", col("start") + col("shift"))
    )


def _merge_duplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    return excerpts.groupBy(*_CONTENT_COLUMNS).agg(
        F.sum("copies").alias("copies"), F.min("first").alias("first")
    )


def _all_occurrences(array: EnhancedSuffixArray) -> _OccurrenceBatches:
    for length, low, high in array.maximal_repeats():
        digest = hashlib.sha256(array.suffixes[low][:length]).hexdigest()
        yield np.arange(low, high), {
            "length": np.full(high - low, length),
            "repeat_id": pa.repeat(digest, high - low),
        }


def _later_occurrences(array: EnhancedSuffixArray) -> _OccurrenceBatches:
    """Yield all but the first occurrence of each repeat, merging those that overlap within an excerpt."""
    lengths = array.longest_earlier_repeats()
    indices = np.flatnonzero(lengths)
    starts = array.shifts[indices]
    first_indices, ends = _merge_spans(
        (array.rows * 2 + array.later)[indices], starts, starts + lengths[indices]
    )
    yield indices[first_indices], {"length": ends - starts[first_indices]}


def _merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per group. Return each merged run's first span index and end, in order."""
    group_offsets = group_ids << 32
    order = np.argsort(group_offsets + starts)
    running_max_end = np.maximum.accumulate((group_offsets + ends)[order])
    is_run_start = (group_offsets + starts)[order] > np.append(-1, running_max_end)[:-1]
    return (
        order[is_run_start],
        running_max_end[np.roll(is_run_start, -1)] - group_offsets[order[is_run_start]],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_chunk(texts[chunk], spans[chunk])
            for chunk in chunk_by_bytes(texts, 8 * CHUNK_BYTES)
        ]
    )


def _remove_spans_from_chunk(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    data, offsets = get_binary_buffers(texts)
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).to_numpy()
    )
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    first_indices, ends = _merge_spans(text_indices, starts, ends)
    text_indices = text_indices[first_indices]
    starts = starts[first_indices]
    removed_counts = np.bincount(text_indices, ends - starts, len(texts)).astype(
        np.int64
    )

    boundaries = np.column_stack([starts, ends]) + offsets[text_indices, None]
    segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    kept_offsets = offsets - lengths_to_offsets(removed_counts)
    return make_struct_array(
        n_bytes=np.diff(offsets),
        n_removed=removed_counts,
        spans=group_into_lists(
            make_struct_array(start=starts, end=ends), text_indices, len(texts)
        ),
        kept=binary_slices(kept_bytes, kept_offsets[:-1], kept_offsets[1:]),
    )
