"""Small test corpora. All texts in this directory are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": ("th", "er", "on", "an", "ing", "ed", "wh", "ble", "st", "ly"),
    "de": ("sch", "ung", "ei", "ä", "keit", "pf", "tz", "ü", "ach", "ge"),
    "ru": ("по", "ст", "ов", "на", "ли", "ть", "ка", "же", "ры", "де"),
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "size",
        "order",
        "slice",
        "row_key",
        "key",
        "label",
        "first",
        "locator",
        "digest",
        "version",
        "start",
        "data",
    ),
    *(
        "quality",
        "spans",
        "fingerprint",
        "shard",
        "position",
        "weight",
        "_metadata",
        "odd.name",
    ),
)


def prose(seed: int, sentences: int = 12, lang: str = "en", lines: int = 3) -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)

    def generate_sentence() -> str:
        words = (
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(rng.randint(5, 14))
        )
        return " ".join(words).capitalize() + "."

    return "\n".join(
        " ".join(generate_sentence() for _ in range(sentences // lines))
        for _ in range(lines)
    )


def junk(seed: int, lines: int = 3) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    text = prose(seed, lines=lines)
    return (
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        " ".join(text.split()[:1] * 80),
    )[seed % 3]


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column; empty, blank, non-ASCII and very long texts; and duplicate rows, ids and texts."""
    return [
        (1, prose(1), "en", "a"),
        (1, prose(1), "en", "a"),
        (1, prose(2), "en", "b"),
        (2, prose(1), None, None),
        (3, None, "en", "a"),
        (4, "", "de", "b"),
        (5, " \t\r\n\n", None, "b"),
        (6, "Ünï 😀 世界 \x00 İ 12", "de", None),
        (7, prose(3, 6000, lines=40), "en", "a"),
        (None, prose(4, lang="de"), "de", "b"),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of the edge-case rows, with extra columns whose names conflict with internal ones."""
    return create_df(spark, edge_case_rows(), DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )


def collect_column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
