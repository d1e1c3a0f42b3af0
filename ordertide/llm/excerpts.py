"""Find and partition the candidate suffixes of a corpus at which a long maximal repeat can start.

A *window* is ``width`` bytes of one text, and its *key* is its minimizer: the smallest hash of its shorter n-grams.
Equal windows have equal keys, so partitioning by key co-locates suffixes that share a ``width``-byte prefix. A
*segment* is a run of consecutive windows with the same key, and is one of four kinds:

- unique: no other segment has its key, so it contains no repeats;
- inner: all segments with its key are identical and have the same preceding byte, so it can only extend a repeat;
- branching: a repeat may start in it;
- crowded: it has a hot key, whose segments must be merged or split before they are sent to a single task.

Segments are classified by hash alone. Only branching and crowded segments become *excerpts*, which hold the segment's
bytes plus the following bytes for as long as the text keeps repeating. That span has a *break* at crowded segments,
after ``MAX_LINKED`` branching segments and every ``SECTION_BYTES``. A break acts like the end of one text and the start
of an overlapping one, so it splits a repeat in two without losing any window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    desc,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ordertide.llm.arrays import (
    RollingHash,
    binary_slices,
    concat_ranges,
    get_binary_buffers,
    run_start_mask,
    run_lengths,
    split_batches_by_bytes,
)
from ordertide.llm.documents import CHUNK_BYTES, materialize_to_staging, text_to_bytes
from ordertide.operators.joins import lookup_join
from ordertide.session import materialize

# Bounds the excerpt length, so 1,000 excerpts with the same key take at most 32 MB.
SECTION_BYTES = 1 << 15
MAX_LINKED = 16
# Sentinel for the byte before the start of a text. It is treated as unequal to every value, including itself.
NO_BYTE = -1
# Substituted for a null doc_id when ordering documents.
MAX_ID = 2**63 - 1

_UNIQUE, _INNER, _BRANCHING, _CROWDED = range(4)
# Sentinel values used in place of a context hash.
_AT_START, _FREQUENT = 0, 1
# Hot keys are detected by sampling. This only reduces shuffle skew: keys the sample misses are still counted exactly.
_SAMPLING_INTERVAL = 32
_MAX_FREQUENT_KEYS = 100_000

_POSITION_SCHEMA = "doc_id long, version long, start long"
_SEGMENTS_SCHEMA = f"{_POSITION_SCHEMA}, key long, context long"
_EXCERPTS_SCHEMA = f"{_POSITION_SCHEMA}, key long, crowded boolean, before long, windows long, data binary"


def document_key() -> list[Column]:
    """Return the ``doc_id`` and ``version`` columns, which order documents and distinguish texts that share an id."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return [doc_id.alias("doc_id"), xxhash64(text_to_bytes()).alias("version")]


def find_excerpts(docs: DataFrame, width: int, crowd: int) -> DataFrame:
    """Extract the excerpts of ``docs``, with at most about ``crowd`` distinct excerpts per ``key``.

    ``start`` is the excerpt's offset in its document and ``before`` is the preceding byte. Its suffixes start at the
    first ``windows`` bytes of ``data``. ``content`` is a hash of ``before``, ``windows`` and ``data``.
    """
    sections = _split_into_sections(docs, width)
    marks = materialize_to_staging(
        _mark_duplicate_segments(sections, width, crowd), "repeat-marks"
    )
    position_cols = ["doc_id", "version", "start"]
    marked_sections = sections.dropDuplicates(position_cols).join(marks, position_cols)
    excerpts = _stage_excerpts(marked_sections, partial(_excerpts, width=width))
    finalized = []
    # Use longer n-grams to split keys with too many distinct excerpts. None remain once the n-gram is the whole window.
    for gram in (width - width // 6, width):
        variant_counts = (
            excerpts.filter("crowded")
            .groupBy("key")
            .agg(countDistinct("content").alias("variants"))
        )
        skewed_keys = materialize(variant_counts.filter(col("variants") > crowd))
        if skewed_keys.isEmpty():
            break
        # Give each variant its own key so that its duplicates stay together. Only the first occurrence is resegmented.
        is_skewed = col("variants").isNotNull()
        rekeyed = lookup_join(excerpts, skewed_keys, ["key"], "left")
        rekeyed = rekeyed.withColumn(
            "key", when(is_skewed, xxhash64("key", "content")).otherwise(col("key"))
        )
        finalized.append(rekeyed.drop("variants"))
        earliest = (
            rekeyed.filter(is_skewed)
            .groupBy("key", "data")
            .agg(F.min(struct(*position_cols)).alias("first"))
        )
        excerpts = _stage_excerpts(
            earliest.select("first.*", "data"),
            partial(_resegment_excerpts, width=width, gram=gram),
        )
    return reduce(DataFrame.unionByName, finalized, excerpts)


def _stage_excerpts(
    df: DataFrame, cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
) -> DataFrame:
    excerpts = df.mapInArrow(cut, _EXCERPTS_SCHEMA).withColumn(
        "content", xxhash64("before", "windows", "data")
    )
    return materialize_to_staging(excerpts, "repeat-excerpts")


class _SegmentBatch:
    """The segments of a batch of byte strings, each at least one window long. Positions are offsets into ``data``."""

    def __init__(
        self, batch: pa.RecordBatch, width: int, gram: int | None = None
    ) -> None:
        gram = gram or (width + 2) // 3
        self._batch = batch
        self.data, self.offsets = get_binary_buffers(batch["data"])
        self.hashes = RollingHash(self.data)
        gram_hashes = self.hashes.of(
            slice(0, len(self.data) - gram + 1), slice(gram, None)
        )
        keys = _sliding_minimum(gram_hashes, width - gram + 1)
        stops = self.offsets[1:] - width + 1
        is_boundary = np.append(run_start_mask(keys), True)
        is_boundary[self.offsets[:-1]] = is_boundary[stops] = True
        # In periodic text, a key persists after its n-gram leaves the window. Splitting there bounds the segment length
        # and exposes the key as repeated.
        recurrences = (
            np.flatnonzero(~is_boundary[1:] & (gram_hashes[: len(keys)] == keys)) + 1
        )
        bounds = np.flatnonzero(is_boundary)
        run_starts = bounds[np.searchsorted(bounds, recurrences) - 1]
        bounds = np.sort(
            np.append(
                bounds,
                recurrences[
                    run_start_mask(run_starts, (recurrences - run_starts) // width)
                ],
            )
        )
        rows = np.searchsorted(self.offsets, bounds[:-1], "right") - 1
        within_row = bounds[:-1] < stops[rows]
        self.rows = rows[within_row]
        self.starts = bounds[:-1][within_row]
        self.stops = bounds[1:][within_row]
        self.ends = self.stops + width - 1
        self.keys = keys[self.starts].view(np.int64)

    def places(
        self, selection: np.ndarray | slice = slice(None)
    ) -> dict[str, np.ndarray]:
        """Return the document key and start offset of each selected segment."""
        rows = self.rows[selection]
        positions = {
            name: self._batch[name].to_numpy()[rows]
            for name in ("doc_id", "version", "start")
        }
        return positions | {
            "start": positions["start"] + self.starts[selection] - self.offsets[rows]
        }

    def excerpts(
        self,
        selection: np.ndarray,
        ends: np.ndarray,
        broken: np.ndarray,
        crowded: np.ndarray,
    ) -> pa.RecordBatch:
        """Build excerpts from the selected segments, extended to ``ends``. ``broken`` flags those that follow a break."""
        starts = self.starts[selection]
        columns = {
            "key": self.keys[selection],
            "crowded": crowded,
            "before": np.where(broken, NO_BYTE, self.data[starts - 1].astype(np.int64)),
            "windows": self.stops[selection] - starts,
            "data": binary_slices(self.data, starts, ends),
        }
        return pa.record_batch(self.places(selection) | columns)


def _split_into_sections(docs: DataFrame, width: int) -> DataFrame:
    """Split texts into overlapping sections so that each window falls in exactly one section."""
    texts = docs.select(*document_key(), text_to_bytes().alias("data")).filter(
        length("data") >= width
    )

    def make_section(start: Column) -> Column:
        data = substring("data", start + 1, SECTION_BYTES + width - 1)
        return struct(start.cast("long").alias("start"), data.alias("data"))

    starts = sequence(lit(0), length("data") - width, lit(SECTION_BYTES))
    return texts.select("doc_id", "version", inline(transform(starts, make_section)))


def _mark_duplicate_segments(sections: DataFrame, width: int, crowd: int) -> DataFrame:
    """Collect each section's non-unique segments into ``marks``, encoded as ``offset * 4 + kind``."""
    sample = sections.filter(
        pmod(xxhash64("doc_id", "version", "start"), lit(_SAMPLING_INTERVAL)) == 0
    )
    counts = (
        sample.mapInArrow(
            partial(_emit_segments, width=width, frequent=[]), _SEGMENTS_SCHEMA
        )
        .groupBy("key")
        .count()
    )
    hot_keys = counts.filter(col("count") * _SAMPLING_INTERVAL > crowd).orderBy(
        desc("count"), "key"
    )
    hot_keys = hot_keys.limit(_MAX_FREQUENT_KEYS).toArrow()["key"].to_numpy()
    segments = sections.mapInArrow(
        partial(_emit_segments, width=width, frequent=np.sort(hot_keys)),
        _SEGMENTS_SCHEMA,
    )

    key_window = Window.partitionBy("key")
    size, min_context, max_context = (
        agg.over(key_window) for agg in (count("*"), F.min("context"), F.max("context"))
    )
    kind = (
        when((col("context") == _FREQUENT) | (size > crowd), _CROWDED)
        .when(size == 1, _UNIQUE)
        .when((min_context == max_context) & (min_context != _AT_START), _INNER)
        .otherwise(_BRANCHING)
    )
    offset = col("start") % SECTION_BYTES
    return (
        segments.withColumn("kind", kind)
        .filter(col("kind") != _UNIQUE)
        .groupBy("doc_id", "version", (col("start") - offset).alias("start"))
        .agg(collect_list((offset * 4 + col("kind")).cast("int")).alias("marks"))
    )


def _emit_segments(
    batches: Iterator[pa.RecordBatch], width: int, frequent: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's position, key and ``context`` (a hash of its bytes and the preceding byte), salting hot keys."""
    for batch in split_batches_by_bytes(batches, "data", CHUNK_BYTES):
        segments = _SegmentBatch(batch, width)
        positions = segments.places()
        contexts = segments.hashes.of(
            np.maximum(segments.starts - 1, 0), segments.ends
        ).view(np.int64)
        contexts[run_start_mask(segments.rows)] = _AT_START
        is_hot_key = np.searchsorted(
            frequent, segments.keys, "right"
        ) > np.searchsorted(frequent, segments.keys)
        contexts[is_hot_key] = _FREQUENT
        salts = np.where(
            is_hot_key,
            (positions["doc_id"] << 24) ^ positions["version"] ^ positions["start"],
            0,
        )
        yield pa.record_batch(
            positions | {"key": segments.keys ^ salts, "context": contexts}
        )


def _excerpts(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "data", CHUNK_BYTES):
        segments = _SegmentBatch(batch, width)
        offsets, marked_kinds = np.divmod(batch["marks"].flatten().to_numpy(), 4)
        positions = (
            np.repeat(
                segments.offsets[:-1], pc.list_value_length(batch["marks"]).to_numpy()
            )
            + offsets
        )
        kinds = np.full(len(segments.keys), _UNIQUE)
        kinds[np.searchsorted(segments.starts, positions)] = marked_kinds

        # Merge inner segments into the preceding non-inner segment.
        heads = np.flatnonzero(kinds != _INNER)
        kinds, ends = (
            kinds[heads],
            segments.ends[heads + run_lengths(kinds != _INNER) - 1],
        )
        broken = run_start_mask(segments.rows[heads], kinds) | (kinds != _BRANCHING)
        broken = concat_ranges(run_lengths(broken)) % MAX_LINKED == 0
        chain_lengths = run_lengths(broken)
        ends = np.repeat(ends[np.cumsum(chain_lengths) - 1], chain_lengths)
        non_unique = kinds != _UNIQUE
        yield segments.excerpts(
            heads[non_unique],
            ends[non_unique],
            broken[non_unique],
            kinds[non_unique] == _CROWDED,
        )


def _resegment_excerpts(
    batches: Iterator[pa.RecordBatch], width: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "data", CHUNK_BYTES):
        segments = _SegmentBatch(batch, width, gram)
        all_true = np.ones(len(segments.keys), bool)
        yield segments.excerpts(
            all_true, segments.ends, broken=all_true, crowded=all_true
        )


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
