"""Spark helpers shared by the operators for reading text, building row keys and staging tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ordertide.llm.arrays import chunk_by_bytes
from ordertide.session import new_scratch_path
from ordertide.sources.inputs import quote_identifier

# Text is passed to NumPy in chunks of this size so that the intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 17
# Spark defaults to 64 MB, and the JVM and Python each hold several off-heap copies of a batch.
ARROW_BATCH_BYTES = 4 << 20


def text_to_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8, treating null as empty."""
    return coalesce(F.col(column).cast("binary"), lit(b""))


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seeds, so task retries reproduce it."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already has a limit configured."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, spark.conf.get(conf_key, str(ARROW_BATCH_BYTES)))


def with_arrow_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], pa.StructArray],
    output_schema: str,
    column: str = "text",
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the ``output_schema`` columns by applying ``compute`` to chunks of ``column``, the only one sent to Python."""
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf(output_schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        chunks = [
            compute(values[rows]) for rows in chunk_by_bytes(values, portion_bytes)
        ]
        return chunks[0] if len(chunks) == 1 else pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and evaluate it twice.
    struct_col = temp_column_name()
    df = docs.withColumn(
        struct_col, compute_udf.asNondeterministic()(text_to_bytes(column))
    )
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def row_key(docs: DataFrame) -> Column:
    """Build a compact row key that only identical rows share. It sorts by ``doc_id``, nulls last."""
    columns = [F.col(quote_identifier(name)) for name in docs.columns]
    content_hash = xxhash64(
        *(col.cast("string") for col in columns), *(col.isNull() for col in columns)
    )
    return struct(
        F.col("doc_id").isNull().alias("anonymous"),
        F.col("doc_id"),
        content_hash.alias("content"),
    )


def select_rows_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the ``docs`` row matching each ``row_key`` in ``selected_keys``, plus any extra columns of the latter.

    Rows are selected on narrow tables, so this is the only shuffle that includes the text.
    """
    join_key = temp_column_name()
    deduplicated = docs.withColumn(join_key, row_key(docs)).dropDuplicates([join_key])
    return deduplicated.join(
        selected_keys.withColumnRenamed("row_key", join_key), join_key
    ).drop(join_key)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize_to_staging(df: DataFrame, purpose: str) -> DataFrame:
    """Write a large DataFrame to shared scratch storage, clean up its shuffle files and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, purpose)
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.select("*").write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
