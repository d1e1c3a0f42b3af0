"""Read and parse CSV summaries with one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, regexp_extract, when

from ordertide.functions.parsing import (
    build_csv_record_pattern,
    parse_integer,
    parse_period,
    unquote,
)
from ordertide.functions.predicates import first_matching_condition
from ordertide.settings import SUMMARY_HEADERS
from ordertide.sources.inputs import STORE_ID_PATTERN, with_file_name_and_store

_FIELD_COLUMNS = ("date_field", "status_field", "quantity_field")


def read_line_folder(
    spark: SparkSession, path: str, store_pattern: str = STORE_ID_PATTERN
) -> DataFrame:
    """Read text files recursively into the ``summary_csv_lines`` schema. Line IDs are unique but not consecutive."""
    text_df = spark.read.text(path, recursiveFileLookup=True)
    lines_df = with_file_name_and_store(
        text_df, col("_metadata.file_path"), path, store_pattern
    )
    return lines_df.select(
        monotonically_increasing_id().alias("line_id"),
        "store_id",
        col("value").alias("raw_line"),
    )


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out empty lines and header lines."""
    return lines_df.filter(~col("raw_line").isin("", ",".join(SUMMARY_HEADERS)))


def parse_summary_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into ``period``, ``status`` and ``quantity``, or record its first error in ``problem``.

    ``problem`` is ``no_store``, ``layout``, ``date`` or ``quantity``. Values are not trimmed or repaired. Spark's
    CSV reader would silently accept an unterminated quote and attribute the count to a truncated status.
    """
    line = col("raw_line")
    record_pattern = build_csv_record_pattern(len(_FIELD_COLUMNS))
    reject_reason = first_matching_condition(
        no_store=col("store_id").isNull(),
        layout=~line.rlike(record_pattern),
        date=col("period").isNull(),
        quantity=col("quantity").isNull() & col("quantity_field").isNotNull(),
    )
    parsed_columns = {
        "period": parse_period(col("date_field")),
        "status": col("status_field"),
        "quantity": parse_integer(col("quantity_field")),
    }
    return (
        filter_data_lines(lines_df)
        .withColumns(
            {
                name: regexp_extract(line, record_pattern, group)
                for group, name in enumerate(_FIELD_COLUMNS, start=1)
            }
        )
        .withColumns({name: unquote(col(name)) for name in _FIELD_COLUMNS})
        .withColumns(parsed_columns)
        .withColumn("problem", reject_reason)
        .withColumns(
            {name: when(col("problem").isNull(), col(name)) for name in parsed_columns}
        )
        .drop(*_FIELD_COLUMNS)
    )
