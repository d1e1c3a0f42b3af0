import random

import numpy as np
import pytest

from ordertide.llm.toxicity import fit_toxicity_model, label_spans, score_toxicity
from tests.llm.support import (
    collect_column,
    documents,
    edge_case_documents,
    edge_case_rows,
    prose,
)
from tests.support import create_df

EXAMPLES_SCHEMA = "text string, label int"
# Made-up words used as placeholders for real insults.
INSULTS = ("grumpkin", "snollygob", "fizzwit", "zörk")


def insulting(seed):
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for _ in range(rng.randint(1, 4)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_training_examples():
    return [(prose(seed), 0) for seed in range(400)] + [
        (insulting(seed), 1) for seed in range(400, 480)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_training_examples(), (None, 1), ("", 0), ("No label.", None)]
    return fit_toxicity_model(label_spans(create_df(spark, rows, EXAMPLES_SCHEMA)))


def test_classifies_unseen_documents(spark, model):
    texts = [
        "An.",
        *map(prose, range(1000, 1039)),
        *map(insulting, range(2000, 2040)),
        "You grumpkin.",
    ]
    toxicity = np.array(
        collect_column(score_toxicity(documents(spark, texts), model), "toxicity")
    )
    assert toxicity[:40].max() < 0.3 < toxicity[40:].min()


def test_span_offsets_locate_toxic_words_at_end_of_long_text(spark, model):
    text = f"😀 {prose(5, 3000)} Zörk, {prose(6, 3)} grumpkin {prose(7, 3)} FIZZWIT"
    [row] = score_toxicity(documents(spark, [text]), model).collect()
    assert [text[start:end] for start, end in row.spans] == [
        "Zörk",
        "grumpkin",
        "FIZZWIT",
    ]
    assert row.toxicity > 0.3


def test_learns_toxic_phrase_of_benign_words_from_labeled_spans(spark):
    def make_example(seed, phrase):
        prefix = prose(seed, 3) + " "
        spans = (
            [{"start": len(prefix), "end": len(prefix + phrase)}]
            if phrase == "soggy turnip"
            else []
        )
        return f"{prefix}{phrase} {prose(-seed, 3)}", len(spans), spans

    phrases = ("soggy turnip", "soggy", "turnip")
    rows = [make_example(seed, phrases[seed % 3]) for seed in range(150)]
    model = fit_toxicity_model(
        create_df(
            spark,
            rows,
            f"{EXAMPLES_SCHEMA}, spans array<struct<start: long, end: long>>",
        )
    )
    holdout = [make_example(900, phrase) for phrase in phrases]
    scored = score_toxicity(documents(spark, [text for text, _, _ in holdout]), model)
    assert collect_column(scored, "spans") == [spans for _, _, spans in holdout]


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    words = f"{insulting(1)} harmless vocabulary indeed {prose(2)}".split(" ")
    near_duplicates = [
        " ".join([*words[:i], f"edit{i}", *words[i + 1 :]]) for i in range(len(words))
    ]
    labeled = label_spans(
        create_df(
            spark,
            make_training_examples() + [(text, 1) for text in near_duplicates],
            EXAMPLES_SCHEMA,
        )
    )
    flagged_words = {
        word
        for row in labeled.collect()
        for start, end in row.spans
        for word in row.text[start:end].split()
    }
    assert flagged_words >= set(INSULTS) and not flagged_words & {
        "harmless",
        "vocabulary",
        "indeed",
    }


def test_scoring_handles_edge_cases_and_empty_input(spark, model):
    docs = edge_case_documents(spark)
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(edge_case_rows())
    assert all(
        0 <= row.toxicity < 0.3 and row.spans == [] and row.size == "mine"
        for row in scored
    )
    assert all(row.toxicity == 0 for row in scored if not (row.text or "").strip())
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_empty_training_set_yields_zero_toxicity(spark):
    empty_model = fit_toxicity_model(label_spans(create_df(spark, [], EXAMPLES_SCHEMA)))
    assert collect_column(
        score_toxicity(documents(spark, [insulting(0), None]), empty_model), "toxicity"
    ) == [0, 0]
