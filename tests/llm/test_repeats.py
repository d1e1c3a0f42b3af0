import hashlib
import random
from collections import defaultdict
from itertools import groupby

import pytest

from ordertide.llm import excerpts
from ordertide.llm.repeats import maximal_repeats, remove_repeats
from tests.llm.support import documents, edge_case_documents, edge_case_rows, prose
from tests.support import collect_sorted_rows, with_task_failures


def remove_repeats_brute_force(texts, width):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                sum(value for value, _ in groupby(removed_mask)),
                kept_bytes,
            )
        )
    return results


def collect_removal_results(docs, width, crowd=1000):
    result = remove_repeats(docs, width, crowd)
    return collect_sorted_rows(
        result.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    )


def make_overlapping_corpus(seed):
    """Build texts with exact and near duplicates, shared passages, periodic content and 99- and 100-byte repeats."""
    rng = random.Random(seed)
    base = prose(seed, 24, "de")
    passage = prose(seed + 1, 6)
    texts = [
        base,
        base,
        None,
        "",
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 400,
        "xyz é" * 300,
        "q" * 101,
    ]
    texts += [f"<{passage[:99]}>", f"[{passage[1:101]}]", prose(seed + 2, 3) * 3]
    for i in range(40):
        offset = rng.randrange(len(base))
        filler = prose(seed + 10 + i, 6)
        texts += [
            f"{base[:offset]}#{base[offset + rng.randrange(3) :]}",
            filler[:150] + passage[: 60 + 9 * i] + filler[150:],
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("seed", "crowd"), [(0, 1000), (1, 3)])
def test_remove_repeats_matches_brute_force(spark, seed, crowd):
    texts = make_overlapping_corpus(seed)
    assert collect_removal_results(
        documents(spark, texts), 100, crowd
    ) == remove_repeats_brute_force(texts, 100)


@pytest.mark.parametrize(("width", "crowd"), [(1, 1000), (9, 1000), (14, 20)])
def test_remove_repeats_matches_brute_force_across_sections_and_task_retries(
    spark, monkeypatch, width, crowd
):
    monkeypatch.setattr(excerpts, "SECTION_BYTES", 64)
    rng = random.Random(width)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(40)]
    docs = with_task_failures(documents(spark, texts).coalesce(2))
    assert collect_removal_results(docs, width, crowd) == remove_repeats_brute_force(
        texts, width
    )


def test_maximal_repeats_returns_all_occurrences(spark):
    rng = random.Random(0)
    a, b, c, d = (
        "".join(rng.choices("abcdefghijklmnop", k=size)) for size in (90, 50, 70, 40)
    )
    texts = [f"1{a}{b}{c}2", f"3{a}{b}4", f"5{b}{c}6{b}", f"{d}7{a}", d, d]
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 30, len(text) + 1):
                before = text[start - 1 : start] or doc_id
                after = text[end : end + 1] or doc_id
                occurrences_by_substring[text[start:end]].append(
                    (doc_id, start, before, after)
                )
    expected = [
        (hashlib.sha256(substring.encode()).hexdigest(), len(substring), doc_id, start)
        for substring, occurrences in occurrences_by_substring.items()
        if len({occurrence[2] for occurrence in occurrences}) > 1
        and len({occurrence[3] for occurrence in occurrences}) > 1
        for doc_id, start, _, _ in occurrences
    ]
    assert len(expected) == 14 and collect_sorted_rows(
        maximal_repeats(documents(spark, texts), 30)
    ) == sorted(expected)


def test_line_shared_by_all_documents_does_not_create_hot_key(spark):
    line = prose(0, 3)[:95]
    docs = documents(
        spark,
        [
            f"{prose(seed, 3)} {seed}{line}{seed} {prose(-seed, 3)}"
            for seed in range(1, 300)
        ],
    )
    distinct_excerpts = (
        excerpts.find_excerpts(docs, 100, crowd=10).select("key", "data").distinct()
    )
    assert (
        max(count for _, count in distinct_excerpts.groupBy("key").count().collect())
        <= 10
    )


def test_exact_duplicates_are_not_fragmented_by_many_near_duplicates(spark):
    base = prose(0, 6)
    texts = [
        f"{base[:offset]}#{base[offset + 1 :]}" for offset in range(0, len(base), 3)
    ] + [base] * 30
    docs = documents(spark, texts)
    last_doc_excerpts = excerpts.find_excerpts(docs, 100, crowd=4).filter(
        f"doc_id = {len(texts) - 1}"
    )
    assert last_doc_excerpts.count() < len(base) / 15
    assert collect_removal_results(docs, 100, crowd=4) == remove_repeats_brute_force(
        texts, 100
    )


def test_remove_repeats_matches_brute_force_on_long_near_duplicates_and_periodic_texts(
    spark,
):
    long_text = prose(0, 1500)
    texts = [
        *(f"{'#' * 7 * i}{i} {long_text}" for i in range(5)),
        "a" * 200_000,
        "word é " * 30_000,
    ]
    assert collect_removal_results(
        documents(spark, texts), 100
    ) == remove_repeats_brute_force(texts, 100)


def test_remove_repeats_handles_edge_cases_and_empty_input(spark):
    docs = edge_case_documents(spark)
    rows = remove_repeats(docs).collect()
    assert len(rows) == len(edge_case_rows()) and all(
        row.version == "mine" for row in rows
    )
    for row in rows:
        data = (row.text or "").encode()
        expected = ([(0, len(data))], b"") if row.doc_id == 2 else ([], data)
        assert (row.n_bytes, row.spans, row.kept) == (len(data), *expected)
    assert remove_repeats(docs.limit(0)).collect() == []
