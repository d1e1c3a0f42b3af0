import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import transform, xxhash64

from ordertide.llm.components import connected_components
from ordertide.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.support import collect_column, documents, edge_case_documents, prose
from tests.support import collect_sorted_rows, create_df


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprint_is_bitwise_majority_of_spark_shingle_hashes(spark):
    shingles = {
        "The  CAT\tsat\x0bon\nÉ": ["the cat sat", "cat sat on", "sat on É"],
        "a a a a b c": ["a a a", "a a a", "a a b", "a b c"],
        " Two joined words ": ["two joined words"],
        " \n": [],
        None: [],
    }
    shingles_df = create_df(
        spark, list(enumerate(shingles.values())), "doc_id long, shingles array<string>"
    )
    hashes = collect_column(
        shingles_df.withColumn(
            "hashes", transform("shingles", lambda shingle: xxhash64(shingle))
        ),
        "hashes",
    )
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in doc_hashes) > len(doc_hashes)
        )
        for doc_hashes in hashes
    ]
    actual = collect_column(
        with_fingerprints(documents(spark, list(shingles))), "fingerprint"
    )
    assert [fingerprint % 2**64 for fingerprint in actual] == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    for fixed_mask in (0, build_covering_masks(3)[4]):
        free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
        differences = np.array(
            [sum(1 << bit for bit in bits) for bits in combinations(free_bits, radius)],
            np.uint64,
        )
        masks = np.array(build_covering_masks(radius, fixed_mask))
        assert ((differences[:, None] & masks.view(np.uint64)) == 0).any(axis=1).all()
        assert ((masks & fixed_mask == fixed_mask) & (masks != fixed_mask)).all()


@pytest.mark.parametrize("max_bucket", [512, 40])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, max_bucket):
    rng = random.Random(0)
    centers = [rng.getrandbits(64) for _ in range(3)] + [0] * 6
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        for _ in range(900)
    )
    nodes = list(
        {(rng.choice(centers) ^ flip_mask) - 2**63 for flip_mask in flip_masks}
    )
    edges = collect_sorted_rows(
        build_fingerprint_edges(
            create_df(spark, [(node,) for node in nodes], "fingerprint long"),
            3,
            max_bucket,
        )
    )
    expected = smallest_reachable(
        nodes, (pair for pair in combinations(nodes, 2) if hamming_distance(*pair) <= 3)
    )
    assert smallest_reachable(nodes, edges) == expected and 1 < len(
        set(expected.values())
    ) < len(nodes)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 500),
        (300, 100),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 200), 300]
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, edges, "a long, b long"))
        )
        == expected
    )


def test_only_near_duplicates_share_component_id(spark):
    originals = [prose(seed, 600) for seed in range(4)]
    docs = documents(
        spark,
        [*originals, *(text + " More." for text in originals), originals[2].upper()],
    )
    assert collect_column(find_near_duplicate_groups(docs), "component_id") == [
        0,
        1,
        2,
        3,
        0,
        1,
        2,
        3,
        2,
    ]


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    groups = collect_sorted_rows(find_near_duplicate_groups(docs).drop("fingerprint"))
    assert groups == [
        (None, None),
        (None, 3),
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 3),
        (6, 6),
        (7, 7),
    ]
    deduplicated = collect_sorted_rows(drop_near_duplicates(docs))
    assert [row[0] for row in deduplicated] == [None, 1, 1, 3, 6, 7] and set(
        deduplicated
    ) <= set(collect_sorted_rows(docs))
    assert drop_near_duplicates(docs.limit(0)).collect() == []
