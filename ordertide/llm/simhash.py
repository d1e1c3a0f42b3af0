"""SimHash near-duplicate detection using covering locality-sensitive hashing (Pagh, 2016).

Each bit mask defines a hash table in which fingerprints collide if they agree on the masked bits. The masks are built
so that any set of ``radius`` bits is excluded by at least one mask, so there are no false negatives within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, xxhash64

from ordertide.llm.arrays import make_struct_array, rebatch_by_key
from ordertide.llm.components import connected_components
from ordertide.llm.documents import select_rows_by_key, row_key, with_arrow_columns
from ordertide.operators.joins import lookup_join
from ordertide.session import materialize

# Capped because the number of hash tables is 2 ** (radius + 1) - 1.
MAX_HAMMING_DISTANCE = 7


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count each time. A text with
    fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.StructArray:
        return make_struct_array(
            fingerprint=np.frombuffer(
                b"".join(map(compute_simhash, texts.to_pylist())), np.int64
            )
        )

    return with_arrow_columns(docs, hash_batch, "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 512
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Documents are connected if their fingerprints are within Hamming distance ``radius``. Rows with a null id are
    matched normally, and a group with only null ids has a null ``component_id``. Null texts and texts with no words
    form one group. Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    doc_fingerprints, representatives = _cluster_fingerprints(
        docs.select("doc_id", "text"), shingle_words, radius, max_bucket
    )
    return lookup_join(
        doc_fingerprints, representatives, ["fingerprint"], "left"
    ).select(
        "row_key.doc_id",
        "fingerprint",
        coalesce("leader", "row_key").doc_id.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 512
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. If several rows share that id, keep only one."""
    doc_fingerprints, representatives = _cluster_fingerprints(
        docs, shingle_words, radius, max_bucket
    )
    joined = lookup_join(doc_fingerprints, representatives, ["fingerprint"], "left")
    return select_rows_by_key(
        docs,
        joined.filter(coalesce("leader", "row_key") == col("row_key"))
        .select("row_key")
        .distinct(),
    )


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return signed masks that all include ``fixed_bits``, such that any ``radius`` other bits are excluded by some mask.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits. Any ``radius`` such vectors are all orthogonal
    to some non-zero v, and the mask for v includes only the bits whose vector is not orthogonal to it.
    """
    if not 0 <= radius <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"the radius must lie between 0 and {MAX_HAMMING_DISTANCE}")
    # Sorting the unit vectors first ensures every mask gains a bit as long as more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    added_bits = [
        sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    ]
    return (np.array(added_bits, np.uint64).view(np.int64) | fixed_bits).tolist()


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = 3, max_bucket: int = 512
) -> DataFrame:
    """Return edges (``a``, ``b``) over distinct fingerprints with the same connectivity as all pairs within the radius.

    Buckets with more than ``max_bucket`` fingerprints are split using covering masks over the remaining free bits, so
    every close pair still shares a bucket. Tasks emit spanning forests rather than all pairs.
    """
    spark = fingerprints.sparkSession
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    entries = fingerprints.select(
        "fingerprint",
        explode(lit(np.array(build_covering_masks(radius)))).alias("mask"),
    )
    finalized_dfs = []
    while True:
        entries = entries.withColumn("bucket", bucket)
        bucket_sizes = entries.groupBy("bucket", "mask").count()
        oversized_buckets = materialize(
            bucket_sizes.filter(col("count") > max(max_bucket, 2**radius)).drop("count")
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            break
        finalized_dfs.append(
            lookup_join(entries, oversized_buckets, ["bucket", "mask"], "left_anti")
        )
        refined_masks = pa.table(
            {
                "mask": masks,
                "finer": [build_covering_masks(radius, mask) for mask in masks],
            }
        )
        buckets_to_split = lookup_join(
            oversized_buckets,
            spark.createDataFrame(refined_masks),
            ["mask"],
            items_per_row="size(finer)",
        )
        entries_to_split = lookup_join(
            entries, buckets_to_split, ["bucket", "mask"], items_per_row="size(finer)"
        )
        entries = materialize(
            entries_to_split.select(
                "fingerprint", explode("finer").alias("mask")
            ).distinct()
        )
    buckets = reduce(DataFrame.unionByName, finalized_dfs, entries).select(
        "bucket", "fingerprint"
    )
    by_bucket = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(
        partial(_find_spanning_edges, radius=radius), "a long, b long"
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``row_key`` and ``fingerprint``, and each fingerprint's representative row key (``leader``).

    Only fingerprints in groups with more than one row have a representative.
    """
    keyed_docs = docs.select(row_key(docs).alias("row_key"), "text")
    doc_fingerprints = materialize(
        with_fingerprints(keyed_docs, shingle_words).drop("text")
    )
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("row_key").alias("first"), count("*").alias("n")
        )
    )
    components = connected_components(
        build_fingerprint_edges(unique_fingerprints, radius, max_bucket)
    )
    clustered = lookup_join(
        unique_fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    clustered = clustered.withColumn("root", coalesce("root", "fingerprint"))
    groups = (
        clustered.groupBy("root")
        .agg(F.min("first").alias("leader"), F.sum("n").alias("size"))
        .filter("size > 1")
    )
    representatives = lookup_join(clustered, materialize(groups), ["root"]).select(
        "fingerprint", "leader"
    )
    return doc_fingerprints, materialize(representatives)


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket, one row offset at a time, and yield a spanning forest of the close pairs."""
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        bucket_ends = np.searchsorted(buckets, buckets, "right")
        rows, offset = np.arange(len(batch)), 1
        while len(rows := rows[rows + offset < bucket_ends[rows]]):
            differing_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
                np.uint64
            )
            matched_rows = rows[np.bitwise_count(differing_bits) <= radius]
            roots = _union_roots(
                roots, node_ids[matched_rows], node_ids[matched_rows + offset]
            )
            offset += 1
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given node pairs and return each node's root, the smallest node in its component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
