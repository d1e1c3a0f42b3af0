import numpy as np
import pytest

from ordertide.llm.quality import fit_quality_model, filter_by_quality, score_quality
from ordertide.llm.samples import collect_examples, sample_labelled_texts
from tests.llm.support import (
    collect_column,
    documents,
    junk,
    edge_case_documents,
    edge_case_rows,
    prose,
)
from tests.support import collect_sorted_rows, create_df

EXAMPLES_SCHEMA = "text string, label int"


@pytest.fixture(scope="module")
def model(spark):
    def make_page(generate_text, seed):
        """Build paragraphs of varying length around a short heading that looks the same on good and bad pages."""
        heading = " ".join(prose(-seed).split()[: 1 + seed % 3]) + "."
        return f"{generate_text(seed, lines=1 + seed % 4)}\n{heading}\n{generate_text(seed + 3000, lines=1 + seed % 7)}"

    rows = [(make_page(prose, seed), 1) for seed in range(200)] + [
        (make_page(junk, seed), 0) for seed in range(200, 320)
    ]
    return fit_quality_model(
        create_df(
            spark, [*rows, (None, 0), ("", 1), ("No label.", None)], EXAMPLES_SCHEMA
        )
    )


def test_separates_unseen_high_and_low_quality_documents(spark, model):
    texts = [
        prose(seed, lang=lang) for seed in range(1000, 1020) for lang in ("en", "ru")
    ]
    texts += [junk(seed) for seed in range(2000, 2040)]
    quality = np.array(
        collect_column(score_quality(documents(spark, texts), model), "quality")
    )
    assert quality[:40].min() > 0.7 > 0.3 > quality[40:].max()


def test_lines_are_labelled_and_weighted_by_length(spark, model):
    good_text, bad_text = prose(1, 36), junk(1)
    [row] = score_quality(
        documents(spark, [f"{good_text}\n\n{bad_text}"]), model
    ).collect()
    assert row.bad_lines == [4, 5, 6]
    assert row.quality == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.03
    )


def test_ambiguous_line_takes_label_of_neighbouring_lines(spark, model):
    texts = [
        f"{generate_text(1, lines=1)}\nAn ed.\n{generate_text(4, lines=1)}"
        for generate_text in (prose, junk)
    ]
    assert collect_column(
        score_quality(documents(spark, texts), model), "bad_lines"
    ) == [[], [0, 1, 2]]


def test_scores_every_edge_case_row(spark, model):
    docs = edge_case_documents(spark)
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(edge_case_rows()) and all(
        row.size == "mine" for row in scored
    )
    assert all(
        0 < row.quality <= 1 if (row.text or "").strip() else row.quality == 0
        for row in scored
    )
    assert len({row.quality for row in scored if row.text == prose(1)}) == 1
    assert score_quality(docs.limit(0), model).collect() == []


def test_filter_returns_passing_rows_unchanged(spark, model):
    docs = edge_case_documents(spark).filter("doc_id IS DISTINCT FROM 6")
    assert collect_sorted_rows(filter_by_quality(docs, model)) == collect_sorted_rows(
        docs.filter("length(text) > 100")
    )


def test_untrained_model_gives_full_score_to_non_empty_text(spark):
    untrained_model = fit_quality_model(create_df(spark, [], EXAMPLES_SCHEMA))
    assert collect_column(
        score_quality(documents(spark, [junk(0), None]), untrained_model), "quality"
    ) == [1, 0]


def test_sampling_skips_conflicting_or_null_labels_and_respects_size_limits(spark):
    docs = documents(spark, [f"text {i:03}" for i in range(100)]).union(
        documents(spark, ["text 999"])
    )
    label_rows = [(0, 1), (0, 1), (1, 1), (1, 0), (2, None), (None, 1), (500, 1)]
    assert collect_sorted_rows(
        sample_labelled_texts(
            docs, create_df(spark, label_rows, "doc_id long, label int")
        )
    ) == [(b"text 000", 1)]
    balanced_sample = sample_labelled_texts(
        docs, docs.selectExpr("doc_id", "int(doc_id < 4) AS label"), 30, balanced=True
    )
    assert collect_sorted_rows(balanced_sample.groupBy("label").count()) == [
        (0, 26),
        (1, 4),
    ]
    assert sorted(
        collect_examples(balanced_sample, bytes_per_label=20)["label"].to_pylist()
    ) == [0, 0, 1, 1]
