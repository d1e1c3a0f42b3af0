"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with ``documents`` and ``labels``.
All stages except the last preserve the input schema, regardless of column names, and do not modify retained rows.
Texts are never truncated, any column may contain nulls, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.llm.byte_pairs import encode_documents
from ordertide.llm.documents import materialize_to_staging
from ordertide.llm.exact_dedup import ExactDeduplicator
from ordertide.llm.mixing import plan_mix
from ordertide.llm.quality import filter_by_quality
from ordertide.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_model,
    read_documents,
    round_robin_weights,
    load_default_vocabulary,
)
from ordertide.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(
        docs, train_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the row with the largest id. Null is treated as empty."""
    return ExactDeduplicator.of(docs).kept_documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Texts without words are dropped."""
    return plan_mix(docs, round_robin_weights(docs)).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and packed ``token_ids``. Null and empty texts produce no tokens."""
    return encode_documents(docs, load_default_vocabulary()).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to the shared staging directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_staging(stage(spark, docs, sf_dir), name)
    return docs
