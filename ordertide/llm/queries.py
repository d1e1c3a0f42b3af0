"""Report queries that run each corpus operator on a data folder with its production settings.

The folder contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``,
``toxic``) and ``embeddings`` (``vec_id``, ``embedding``). A quarter of the documents are held out from all training so
that the classifier reports can be used for evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    row_number,
    sha2,
    size,
)

from ordertide.llm.byte_pairs import Vocabulary, encode_documents
from ordertide.llm.crf import Crf
from ordertide.llm.exact_dedup import ExactDeduplicator
from ordertide.llm.language import (
    UNDETERMINED_LANGUAGE,
    fit_language_model,
    identify_languages,
)
from ordertide.llm.licenses import scan_licenses, load_default_templates
from ordertide.llm.mixing import plan_mix
from ordertide.llm.quality import fit_quality_model, score_quality
from ordertide.llm.repeats import remove_repeats
from ordertide.llm.samples import sample_labelled_texts
from ordertide.llm.simhash import find_near_duplicate_groups
from ordertide.llm.top_k import quantize, top_k
from ordertide.llm.toxicity import fit_toxicity_model, label_spans, score_toxicity
from ordertide.session import new_scratch_path
from ordertide.sources.inputs import table_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3

# Equivalent DuckDB queries for the two reports that can be expressed in SQL.
EXACT_DUPLICATES_SQL = """
WITH normalized AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY text)
"""
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id % 100 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table with all its columns."""
    return spark.read.parquet(table_path(folder, "documents"))


def held_out() -> Column:
    """Return whether a document is excluded from training. Documents with a null ID are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(True)).alias(
        "held_out"
    )


def train_quality_model(spark: SparkSession, folder: str) -> Crf:
    """Train the quality model on the folder's labeled documents."""
    return fit_quality_model(_load_training_examples(spark, folder, "quality"))


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in name order, nulls last."""
    source_rank = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return (
        docs.select("source").distinct().withColumn("weight", (source_rank - 1) % 3 + 1)
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, whether it meets the threshold, and its bad lines."""
    scored = score_quality(
        read_documents(spark, folder), train_quality_model(spark, folder)
    )
    return scored.select(
        *_prediction_columns("quality", QUALITY_THRESHOLD), "bad_lines"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document in a corpus-sized mix that uses each at most three times."""
    docs = read_documents(spark, folder).select("doc_id", "text", "source")
    return plan_mix(docs, round_robin_weights(docs)).usage()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's nearest language, its cosine similarity, and whether it was rejected as low-confidence."""
    docs = read_documents(spark, folder)
    return identify_languages(
        docs, fit_language_model(docs.filter(~held_out()))
    ).select(
        "doc_id",
        held_out(),
        col("nearest_language").alias("lang_pred"),
        col("similarity").alias("score"),
        (col("language") == UNDETERMINED_LANGUAGE).alias("rejected"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, whether it is classified as toxic, and its toxic spans."""
    model = fit_toxicity_model(
        label_spans(_load_training_examples(spark, folder, "toxic"))
    )
    return score_toxicity(read_documents(spark, folder), model).select(
        *_prediction_columns("toxicity", TOXICITY_THRESHOLD), "spans"
    )


def exact_copies(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. Reusing ``state`` hashes only new files."""
    dedup = ExactDeduplicator(
        spark,
        table_path(folder, "documents"),
        state or new_scratch_path(spark, "exact-dedup"),
    )
    groups = dedup.catch_up().groups()
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing substrings of at least 100 bytes that occur earlier in the corpus."""
    return remove_repeats(read_documents(spark, folder), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded bytes."""
    encoded = encode_documents(
        read_documents(spark, folder),
        load_default_vocabulary(tokenizer_dir),
        round_trip=True,
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for each embedding whose ID is a multiple of 100."""
    vectors = quantize(spark.read.parquet(table_path(folder, "embeddings")), scale=1024)
    return top_k(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(
        read_documents(spark, folder), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected license, if any, and all spans that match a license template."""
    scanned = scan_licenses(read_documents(spark, folder), load_default_templates())
    return scanned.select("doc_id", "license", "dice", "matches")


def _load_training_examples(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    labels = spark.read.parquet(table_path(folder, "labels")).filter(~held_out())
    return sample_labelled_texts(
        read_documents(spark, folder),
        labels.select("doc_id", col(label_col).alias("label")),
    )


def _prediction_columns(score_col: str, threshold: float) -> list[Column | str]:
    predicted = (col(score_col) >= threshold).cast("int")
    return [
        "doc_id",
        held_out(),
        col(score_col).alias("score"),
        predicted.alias("predicted"),
    ]
