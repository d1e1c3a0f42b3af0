"""Mix sources according to target weights, using only DataFrame functions.

Each source is treated as a cyclic stream of its documents in seeded random order, split into blocks with a fixed word
count. The source's target determines an exact block quota. A hypergeometric tree splits the quotas across the output
shards, and each shard samples its own range of every source's permuted blocks and shuffles the result.
Documents are never split: each is assigned to the block that contains its middle word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ordertide.llm.documents import select_rows_by_key, row_key, temp_column_name
from ordertide.llm.hypergeometric import permute_index, split_quotas
from ordertide.session import materialize, repartition_for_compute

MAX_SOURCES = 100_000
# Compute each source's cumulative word count in this many slices so that no single task processes a large source.
_NUM_SLICES = 1024
# Duplicate rows get one offset as a group, then are exploded in runs of this size that can be spread across tasks.
_COPIES_PER_RUN = 100_000


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus word count, using each source at most ``max_repeats`` times."""

    share: float = 1.0
    max_repeats: float = 3.0
    block_words: int = 2048
    blocks_per_shard: int = 16_384
    min_shards: int = 64
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. Neither ``placed`` nor ``draws`` contains document text.

    ``placed`` has one row per input row, with its ``offset`` in the source's stream. ``draws`` has one row per draw
    of a document, with its ``shard`` and ``position`` in that shard. In both, ``copy`` distinguishes duplicate rows.
    """

    docs: DataFrame
    placed: DataFrame
    draws: DataFrame

    def documents(self) -> DataFrame:
        """Return one unchanged input row per draw, partitioned by shard and sorted by position within each shard."""
        location_col = temp_column_name()
        sampled_docs = select_rows_by_key(
            self.docs,
            self.draws.select(
                "row_key", struct("shard", "position").alias(location_col)
            ),
        )
        return (
            sampled_docs.repartition(col(location_col).shard)
            .sortWithinPartitions(location_col)
            .drop(location_col)
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        sampled_words = self.draws.groupBy("row_key", "copy").agg(
            F.sum("size").alias("taken")
        )
        return self.placed.join(
            sampled_words.hint("merge"), ["row_key", "copy"], "left"
        ).select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``) using ``weights`` (``source``, ``weight``).

    Each source's sampled word count is within half a document of its target. The plan depends on the rows and the seed,
    not on row order or partitioning. Null is treated as a regular source. Sources without a positive weight and
    documents without words are never sampled, and multiple weights for a source are summed. Duplicate rows and rows
    with a null ID count as separate documents, and ties in the seeded order are broken by ID. Other columns are
    preserved regardless of name, and empty input produces an empty mix.
    """
    seed = lit(settings.seed)
    word_counts = docs.select(
        row_key(docs).alias("row_key"), "source", word_count().alias("size")
    )
    doc_sizes = (
        materialize(
            word_counts.groupBy(*word_counts.columns).agg(count("*").alias("copies"))
        )
        .withColumns(
            {"words": col("size") * col("copies"), "order": xxhash64(seed, "row_key")}
        )
        .withColumn(
            "slice", struct("source", pmod("order", lit(_NUM_SLICES)).alias("number"))
        )
    )
    slice_totals = doc_sizes.groupBy("slice").agg(F.sum("words").alias("slice_words"))
    source_totals = doc_sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        compute_source_targets(
            source_totals, weights, settings.share, settings.max_repeats
        ).withColumns(
            {
                "source_no": row_number().over(Window.orderBy("source")) - 1,
                "quota": ceil(col("target") / settings.block_words),
            }
        )
    )
    source_window = Window.partitionBy("source_no").orderBy("slice.number")
    slice_offsets = slice_totals.join(
        sources, col("slice.source").eqNullSafe(col("source"))
    ).withColumn("start", _exclusive_cumsum("slice_words", source_window))
    slice_window = Window.partitionBy("slice").orderBy("order", "row_key")
    distinct_docs = materialize(
        doc_sizes.drop("source")
        .join(slice_offsets, "slice")
        .withColumn("offset", col("start") + _exclusive_cumsum("words", slice_window))
        .select(
            "row_key",
            "source",
            "source_no",
            "source_size",
            "target",
            "size",
            "offset",
            "copies",
        )
    )
    doc_offsets = _explode_copies(distinct_docs)
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(seed, "source_no", "middle"), "source_no", "middle"
    )
    # Force a sort-merge join: blocks and draws can be exploded from few rows but grow too large to broadcast.
    blocks = _assign_blocks_to_shards(sources, settings).hint("merge")
    draws = _explode_draws(doc_offsets, settings.block_words).join(
        blocks, ["source_no", "block"]
    )
    return MixPlan(
        docs, doc_offsets, draws.withColumn("position", row_number().over(shard_window))
    )


def word_count(column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(column, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def compute_source_targets(
    source_totals: DataFrame, weights: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add each source's ``target``: its weighted share of the word budget, redistributing the excess of capped sources.

    Uses water-filling: sources reach their caps in order of cap / weight. Assuming that only the preceding sources are
    capped gives a lower bound on words per unit weight. The bound is exact for one source, so the maximum is correct.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    source_weights = weights.groupBy(col("source").alias("weighed")).agg(
        F.sum(weight.cast("double")).alias("weight")
    )
    sources = source_totals.join(
        source_weights.filter(weight > 0),
        col("source").eqNullSafe(col("weighed")),
        "left",
    )
    cap_window = Window.orderBy((cap / weight).asc_nulls_last(), "source")
    global_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum("source_size").over(global_window) * float(
        share
    ) - _exclusive_cumsum(cap, cap_window)
    words_per_weight = remaining_budget / F.sum(weight).over(
        cap_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    target = when(weight.isNull(), 0.0).otherwise(
        least(cap, weight * F.max("level").over(global_window))
    )
    return sources.withColumn("level", words_per_weight).select(
        "source", "source_size", target.alias("target")
    )


def _explode_copies(distinct_docs: DataFrame) -> DataFrame:
    """Explode to one row per ``copy``, at consecutive offsets from ``offset``. Only duplicated rows are shuffled."""
    last_copy = col("copies") - 1
    run_start = col("run")
    runs = distinct_docs.filter(last_copy > 0).withColumn(
        "run", explode(sequence(lit(1), last_copy, lit(_COPIES_PER_RUN)))
    )
    copy_indices = sequence(
        run_start, least(run_start + _COPIES_PER_RUN - 1, last_copy)
    )
    duplicates = (
        repartition_for_compute(runs, "row_key", "run")
        .withColumn("copy", explode(copy_indices))
        .drop("run")
    )
    all_copies = distinct_docs.withColumn("copy", lit(0).cast("long")).unionByName(
        duplicates
    )
    return all_copies.withColumn(
        "offset", col("offset") + col("copy") * col("size")
    ).drop("copies")


def _explode_draws(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Explode to one row per occurrence of a document's middle word in its source's stream before the target."""
    first_midpoint = col("offset") + shiftright("size", 1)
    midpoints = sequence(first_midpoint, ceil("target") - 1, col("source_size"))
    return (
        doc_offsets.filter((col("size") > 0) & (first_midpoint < col("target")))
        .select(
            "row_key", "copy", "source_no", "size", explode(midpoints).alias("middle")
        )
        .withColumn("block", call_function("div", col("middle"), lit(block_words)))
    )


def _assign_blocks_to_shards(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign a ``shard`` to every ``block`` in each source's quota."""
    num_sources, num_blocks = sources.agg(count("*"), F.sum("quota")).first()
    if num_sources > MAX_SOURCES:
        raise ValueError(
            f"{num_sources} sources are more than the {MAX_SOURCES} that one mix can weigh; group them first"
        )
    num_shards = max(
        settings.min_shards, math.ceil((num_blocks or 0) / settings.blocks_per_shard)
    )
    shard_ranges = split_quotas(sources, num_shards, settings.seed).join(
        sources.select("source_no", "quota"), "source_no"
    )
    draws = repartition_for_compute(shard_ranges, "shard").withColumn(
        "draw", expr("explode(sequence(first, first + count - 1))")
    )
    block = permute_index(
        col("draw"), col("quota"), xxhash64(lit(settings.seed), "source_no")
    )
    return draws.select("shard", "source_no", block.alias("block"))


def _exclusive_cumsum(value: Column | str, window: Window) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
