"""Tests for the reports and the corpus pipeline, run against the shared test tables."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from ordertide.llm import __main__ as command_line
from ordertide.llm import queries
from ordertide.llm.documents import materialize_to_staging
from tests.llm.support import edge_case_documents
from tests.llm.test_repeats import remove_repeats_brute_force
from tests.llm.test_simhash import hamming_distance, smallest_reachable
from tests.support import assert_same_table, to_pandas, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def corpus():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def truth(corpus):
    return run_sql(
        corpus, "FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id"
    ).to_pandas()


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["exact copies", "nearest embeddings"],
)
def test_report_matches_reference_sql(spark, corpus, report, sql):
    assert_same_table(report(spark, corpus).toArrow(), run_sql(corpus, sql))


@pytest.mark.parametrize(
    ("report", "prediction", "label", "accuracy"),
    [
        (queries.quality_scores, "predicted", "quality", 0.97),
        (queries.toxicity_scores, "predicted", "toxic", 0.92),
        (queries.document_languages, "lang_pred", "lang", 0.99),
    ],
)
def test_classifier_is_accurate_on_held_out_documents(
    spark, corpus, truth, report, prediction, label, accuracy
):
    scored = to_pandas(report(spark, corpus)).merge(truth, on="doc_id", validate="1:1")
    assert len(scored) == len(truth) and scored["score"].between(0, 1).all()
    assert list(scored["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored["doc_id"]
    ]
    holdout = scored[scored["held_out"] & scored[label].notna()]
    assert (holdout[prediction] == holdout[label]).mean() >= accuracy


def test_repeated_passages_match_brute_force(spark, corpus, truth):
    expected = [
        (*row, hashlib.sha256(kept_bytes).hexdigest())
        for *row, kept_bytes in remove_repeats_brute_force(truth["text"], 100)
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, corpus)) == expected


def test_near_duplicates_match_brute_force(spark, corpus):
    rows = collect_sorted_rows(queries.near_copies(spark, corpus))
    fingerprints = {doc_id: int(fingerprint, 16) for doc_id, fingerprint, _ in rows}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = smallest_reachable(fingerprints, edges)
    assert rows == [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_source_mix_assigns_weights_round_robin_and_meets_targets(spark, corpus, truth):
    mix = to_pandas(queries.source_mix(spark, corpus)).sort_values("doc_id")
    assert list(mix["size"]) == [len(text.encode().split()) for text in truth["text"]]
    sources = mix.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    weights = np.arange(len(sources)) % 3 + 1
    np.testing.assert_allclose(
        sources["target"], mix["size"].sum() * weights / weights.sum()
    )
    assert (
        (sources["taken"] - sources["target"]).abs() <= sources["size"] / 2 + 1
    ).all()


def test_tokenization_round_trip_is_lossless(spark, corpus, truth):
    digests = collect_sorted_rows(
        queries.token_round_trip(spark, corpus).select("doc_id", "decoded_sha256")
    )
    assert digests == list(
        enumerate(hashlib.sha256(text.encode()).hexdigest() for text in truth["text"])
    )


def test_cli_writes_document_licenses(spark, corpus, truth, folder, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["document_licenses", corpus, folder])
    licenses = to_pandas(spark.read.parquet(folder).orderBy("doc_id"))["license"]
    assert list(licenses == "MIT") == list(truth["text"].str.contains("MIT License"))
    assert list(licenses.notna()) == list(
        truth["text"].str.contains("(?i)license|rights reserved")
    )


def test_pipeline_filters_low_quality_deduplicates_and_upsamples_at_most_three_times(
    spark, corpus, truth
):
    result = to_pandas(corpus_pipeline.run(spark, corpus))
    doc_counts = Counter(result["doc_id"])
    retained_docs = truth[truth["doc_id"].isin(result["doc_id"])]
    assert (
        1 < max(doc_counts.values()) <= 3
        and (result["n_tokens"] * 4 == result["token_ids"].map(len)).all()
    )
    assert (
        retained_docs["text"].is_unique
        and retained_docs["quality"].mean() > 0.98
        and len(retained_docs) > len(truth) / 2
    )


@pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus, stage):
    docs = materialize_to_staging(edge_case_documents(spark), "odd")
    result = materialize_to_staging(stage(spark, docs, corpus), "result")
    if stage is corpus_pipeline.encode_tokens:
        assert collect_sorted_rows(
            result.drop("n_tokens", "token_ids")
        ) == collect_sorted_rows(docs.drop("text"))
    else:
        assert result.dtypes == docs.dtypes and set() < set(
            collect_sorted_rows(result)
        ) < set(collect_sorted_rows(docs))
    assert (
        stage(spark, materialize_to_staging(docs.limit(0), "empty"), corpus).collect()
        == []
    )
