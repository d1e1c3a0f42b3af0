"""Size-limited samples of labeled texts for training the classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from ordertide.llm.documents import text_to_bytes, deterministic_uniform
from ordertide.operators.joins import lookup_join
from ordertide.session import materialize

MAX_EXAMPLES = 30_000


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_EXAMPLES,
    balanced: bool = False,
) -> DataFrame:
    """Sample up to ``max_rows`` IDs by hash and return their distinct full ``text`` (UTF-8) and ``label`` pairs.

    ``labels`` has ``doc_id`` and ``label`` columns. Null IDs, null labels, IDs with conflicting labels and IDs without
    a matching document are ignored. If an ID has several texts, the lexicographically smallest is used. A ``balanced``
    sample has roughly the same number of examples per label, or all examples of a rare label.
    """
    label_bounds = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
    )
    valid_labels = label_bounds.where("label = other").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sort_key = deterministic_uniform("doc_id")
    if balanced:
        valid_labels = materialize(valid_labels)
        valid_labels = lookup_join(
            valid_labels, materialize(valid_labels.groupBy("label").count()), ["label"]
        )
        sort_key *= col("count")
    sampled_labels = (
        valid_labels.orderBy(sort_key, "doc_id")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    texts = docs.select("doc_id", text_to_bytes().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return materialize(deduplicated.select("text", "label").distinct())


def collect_examples(
    examples: DataFrame, bytes_per_label: int, max_rows: int = MAX_EXAMPLES
) -> pa.RecordBatch:
    """Collect up to ``max_rows`` distinct examples to the driver, ordered deterministically by content hash.

    Each label is limited to ``bytes_per_label`` bytes of text. Texts are never truncated.
    """
    hashed_examples = examples.withColumn("text", text_to_bytes()).withColumn(
        "draw", xxhash64("text", "label")
    )
    sizes = hashed_examples.select("draw", "label", length("text").alias("size")).where(
        col("size") <= bytes_per_label
    )
    sizes = (
        sizes.dropna().distinct().orderBy("draw").limit(max_rows).toArrow().to_pandas()
    )
    sampled_hashes = pa.table(
        {
            "draw": sizes["draw"][
                sizes.groupby("label")["size"].cumsum() <= bytes_per_label
            ]
        }
    )
    sample = hashed_examples.join(
        broadcast(examples.sparkSession.createDataFrame(sampled_hashes)), "draw"
    ).dropDuplicates(["draw"])
    table = sample.toArrow().sort_by("draw")
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema.names
    )
