"""Allocate block quotas to shards with a tree of multivariate hypergeometric draws, using only SQL expressions.

Shuffling all blocks and splitting them into shards would give each shard a hypergeometric share of every source.
The tree samples those shares directly: each node splits its blocks between the two halves of its shard range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    call_function,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ordertide.llm.documents import deterministic_uniform
from ordertide.session import repartition_for_compute

# Outcomes further from the mean have negligible probability at double precision.
_NUM_STD_DEVS = 10
_LEVELS_PER_STAGE = 7
_SWAP_ROUNDS = 32


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in a ``population`` appear in ``draws`` draws without replacement.

    A single pass computes each outcome's weight from the previous one and selects one by weighted reservoir sampling.
    """
    failures = population - successes
    mean = draws * (successes / greatest(population, lit(1)))
    margin = _NUM_STD_DEVS * (
        sqrt(mean * (failures / greatest(population, lit(1)))) + 1
    )
    low = greatest(lit(0), draws - failures, floor(mean - margin))
    high = least(draws, successes, ceil(mean + margin))

    def make_state(weight: Column, total: Column, outcome: Column) -> Column:
        return struct(
            weight.alias("weight"), total.alias("total"), outcome.alias("outcome")
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        total = acc.total + acc.weight
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (failures - draws + outcome + 1)
        )
        selected = when(
            deterministic_uniform(seed, outcome) * total < acc.weight, outcome
        ).otherwise(acc.outcome)
        return make_state(acc.weight * pmf_ratio, total, selected)

    return aggregate(
        sequence(low, high),
        make_state(lit(1.0), lit(0.0), low),
        update_state,
        lambda acc: acc.outcome,
    )


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``draws`` draws without replacement from categories of size ``counts``."""

    def make_state(
        population: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return struct(
            population.alias("population"),
            remaining_draws.alias("wanted"),
            samples.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        drawn = sample_hypergeometric(
            acc.population, count, acc.wanted, xxhash64(seed, F.size(acc.taken))
        )
        # Wrap the draw in a one-element array so that it is evaluated once even though it is used twice.
        return transform(
            array(drawn),
            lambda n: make_state(
                acc.population - count, acc.wanted - n, array_append(acc.taken, n)
            ),
        )[0]

    initial_state = make_state(
        _array_sum(counts), draws.cast("long"), array().cast("array<long>")
    )
    return aggregate(counts, initial_state, sample_category, lambda acc: acc.taken)


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split the ``quota`` of each ``source_no`` (0, 1, ...) across shards whose totals differ by at most one.

    Returns ``shard``, ``source_no``, ``first`` and ``count``. A source's ranges ``[first, first + count)`` cover
    ``[0, quota)`` without overlap. Each node stores one count per source, so the caller must limit the number of sources.
    """
    counts = sort_array(
        collect_list(struct("source_no", col("quota").cast("long").alias("quota")))
    ).quota
    nodes = quotas.agg(counts.alias("counts")).select(
        lit(0).alias("shard"),
        lit(shards).alias("width"),
        transform("counts", lambda count: count * 0).alias("firsts"),
        "counts",
    )
    left_counts, children = _split_shard_range(seed)
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = repartition_for_compute(nodes, "shard")
        nodes = (
            nodes.withColumn("left", left_counts)
            .select(inline(children))
            .filter("width > 0")
        )
    leaves = nodes.select(
        "shard", posexplode(arrays_zip("firsts", "counts")).alias("source_no", "range")
    )
    return leaves.selectExpr(
        "shard", "source_no", "range.firsts AS first", "range.counts AS count"
    ).filter("count > 0")


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map ``index`` through a seeded permutation of ``[0, size)`` using the swap-or-not shuffle (Hoang et al., 2012)."""

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, round_no), size) - position, size)
        return when(
            xxhash64(seed, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def _split_shard_range(seed: int) -> tuple[Column, Column]:
    """Return expressions for the ``left`` counts and the children of a node spanning ``[shard, shard + width)``."""
    fields = ("shard", "width", "firsts", "counts")
    shard, width, offsets, counts, left_counts = map(col, (*fields, "left"))
    left_width = shiftright(width, 1)
    left_capacity = call_function("div", _array_sum(counts) * left_width, width)

    def make_node(*values: Column) -> Column:
        return struct(*(value.alias(name) for name, value in zip(fields, values)))

    children = array(
        make_node(shard, left_width, offsets, left_counts),
        make_node(
            shard + left_width,
            width - left_width,
            zip_with(
                offsets, left_counts, lambda offset, left_count: offset + left_count
            ),
            zip_with(counts, left_counts, lambda count, left_count: count - left_count),
        ),
    )
    return (
        sample_multivariate_hypergeometric(
            counts, left_capacity, xxhash64(lit(seed), shard, width)
        ),
        children,
    )


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)
