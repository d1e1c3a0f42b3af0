import math
import re
from collections import Counter

import numpy as np
import pytest

from ordertide.llm.language import fit_language_model, identify_languages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_column,
    documents,
    edge_case_documents,
    edge_case_rows,
    prose,
)
from tests.support import collect_sorted_rows, create_df


def make_labelled_documents(spark, pairs):
    return create_df(
        spark,
        [(doc_id, text, lang, None) for doc_id, (text, lang) in enumerate(pairs)],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    # The synthetic language "xx" is written in two scripts.
    lang_by_style = {"en": "en", "de": "xx", "ru": "xx"}
    pairs = [
        (prose(seed, lang=style), lang)
        for seed in range(40)
        for style, lang in lang_by_style.items()
    ]
    return fit_language_model(
        make_labelled_documents(
            spark, [*pairs, (None, "en"), ("123", "digits"), (prose(0), None)]
        )
    )


def test_identifies_language_of_unseen_texts_in_either_script(spark, model):
    texts = [
        prose(seed, lang=style)
        for seed in range(100, 120)
        for style in ("en", "de", "ru")
    ]
    assert (
        collect_column(identify_languages(documents(spark, texts), model), "language")
        == ["en", "xx", "xx"] * 20
    )
    assert model.languages.count("xx") > 1
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=1), 1, rtol=1e-5)


def test_text_far_from_all_centroids_is_undetermined(spark, model):
    [row] = identify_languages(
        documents(spark, ["Καλημέρα κόσμε, τι κάνεις σήμερα; an"]), model
    ).collect()
    assert (
        row.language == "und"
        and row.nearest_language in ("en", "xx")
        and row.similarity < 0.2
    )


def test_similarity_matches_tf_idf_cosine_similarity(spark):
    def count_ngrams(text):
        padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
        ngrams = (
            word[start : start + size]
            for word in padded_words
            for size in (1, 2, 3)
            for start in range(len(word) - size + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    def compute_tf_idf(text):
        idf = {
            ngram: 1
            + math.log(
                3 / (1 + sum(ngram in count_ngrams(doc) for doc in training_texts))
            )
            for ngram in count_ngrams(text)
        }
        weights = {
            ngram: (1 + math.log(count)) * idf[ngram]
            for ngram, count in count_ngrams(text).items()
        }
        return {
            ngram: weight / math.hypot(*weights.values())
            for ngram, weight in weights.items()
        }

    training_texts = ["The cat, the hat.", "Der Hut"]
    text = "That  CAT sat!"
    model = fit_language_model(
        make_labelled_documents(spark, zip(training_texts, ("en", "de")))
    )
    expected = sum(
        weight * compute_tf_idf(training_texts[0]).get(ngram, 0)
        for ngram, weight in compute_tf_idf(text).items()
    )
    scored = identify_languages(
        documents(spark, ["Hut", text, "", text]).coalesce(1), model
    )
    assert collect_column(scored, "similarity")[1::2] == pytest.approx(
        [expected] * 2, abs=1e-5
    )


def test_returns_prediction_for_every_edge_case_row(spark):
    docs = edge_case_documents(spark)
    model = fit_language_model(docs)
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.similarity <= 1 and row.label == "mine" for row in rows
    )
    assert all(
        (row.nearest_language == "und") != any(map(str.isalpha, row.text or ""))
        for row in rows
    )
    assert identify_languages(docs.limit(0), model).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    predictions = identify_languages(
        documents(spark, ["Words"]),
        fit_language_model(make_labelled_documents(spark, [])),
    )
    assert collect_sorted_rows(predictions) == [(0, "Words", "und", "und", 0)]
