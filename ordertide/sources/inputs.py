"""Schemas and readers for the input tables."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    url_decode,
)

from ordertide.folders import HadoopDirectory, escape_glob_path
from ordertide.sources.tables import Table

# Columns used by the jobs. Source tables may have additional columns.
SCHEMAS = {
    "order_facts": """order_id BIGINT, store_id BIGINT, customer_id BIGINT, ordered_at TIMESTAMP_NTZ,
        status STRING, loaded_at TIMESTAMP_NTZ""",
    "order_changes": """change_id BIGINT, order_id BIGINT, op STRING, store_id BIGINT,
        ordered_at TIMESTAMP_NTZ, status STRING, changed_at TIMESTAMP_NTZ""",
    "status_summary": "store_id BIGINT, summary_date DATE, status STRING, quantity BIGINT, reported_at TIMESTAMP_NTZ",
    "summary_workbooks": """workbook_id BIGINT, store_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_NTZ,
        file_bytes BINARY""",
    "summary_csv_lines": "line_id BIGINT, store_id BIGINT, raw_line STRING",
    "summary_text_dates": "line_id BIGINT, store_id BIGINT, date_text STRING, status STRING, quantity BIGINT",
    "forecast_archive": """forecast_id BIGINT, store_id BIGINT, forecast_date DATE, total_forecast BIGINT,
        delivered_forecast BIGINT, cancelled_forecast BIGINT, generated_at TIMESTAMP_NTZ""",
    "stores": "store_id BIGINT, zone_id BIGINT, category STRING, opened_on DATE",
    "zones": "zone_id BIGINT, region_name STRING",
    "holiday_calendar": "holiday_date DATE",
    "forest_nodes": """node_id BIGINT, metric STRING, tree_no INT, node_depth INT, feature STRING,
        threshold DOUBLE, left_id BIGINT, right_id BIGINT, node_value DOUBLE""",
}

# For raw files, the store ID is the numeric suffix of the top-level directory, e.g. local_17/2025/july.xlsx.
STORE_ID_PATTERN = r"^[^/]*?(\d+)/"
# Optional partition column of the order table, holding the date of ``loaded_at``.
LOAD_DATE_COLUMN = "loaded_on"

_SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?/"
_CSV_OPTIONS = {"header": "true", "escape": '"', "enforceSchema": "false"}


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` naming the first missing required column. Matching is case-insensitive, as in Spark."""
    available_lower = {name.lower() for name in available}
    for name in required:
        if name.lower() not in available_lower:
            raise ValueError(f'column "{name}" is missing from {source}')


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def scan_files(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read files using their own schema. The "table" format reads versioned tables written by merges and streams.

    CSV requires a header and is read as strings. Quoted fields may span lines, so files are not splittable.
    Use "single_line_csv" when no field spans lines, which lets Spark split a single file across tasks.
    """
    if file_format == "table":
        return Table(spark, path).read()
    if file_format in ("csv", "single_line_csv"):
        return spark.read.csv(path, multiLine=file_format == "csv", **_CSV_OPTIONS)
    return spark.read.load(path, file_format)


def conform_to_schema(
    df: DataFrame, schema: str, source: str, *columns: str
) -> DataFrame:
    """Select the columns in ``schema``, or only ``columns`` if given, and cast them to their declared types.

    A missing column raises an error. Passing the schema to the reader would instead fill it with nulls,
    silently producing a plausible-looking forecast.
    """
    column_types = dict(declaration.split() for declaration in schema.split(","))
    require_columns(df.columns, columns or column_types, source)
    return df.selectExpr(
        *(
            f"CAST({name} AS {column_types[name]}) AS {name}"
            for name in columns or column_types
        )
    )


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read a table with its declared schema. If ``columns`` are given, only those are required and returned."""
    path = table_path(data_dir, table_name)
    return conform_to_schema(
        scan_files(spark, path), SCHEMAS[table_name], path, *columns
    )


def stream_files(spark: SparkSession, path: str, batch_bytes: int) -> DataFrame:
    """Stream a Parquet file or directory, oldest files first, in micro-batches of about ``batch_bytes``."""
    # The default maxFileAge would skip a moved-in file whose timestamp is over a week older than the newest file's.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    if HadoopDirectory(spark, path).exists():
        options["basePath"] = path
    # The file stream source accepts a single file only if the path is a glob pattern.
    parent, separator, name = escape_glob_path(path.rstrip("/")).rpartition("/")
    reader = spark.readStream.schema(
        spark.read.parquet(escape_glob_path(path)).schema
    ).options(**options)
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int, *columns: str
) -> DataFrame:
    """Stream a table's files with its declared schema. Streaming equivalent of ``read_table``."""
    path = table_path(data_dir, table_name)
    return conform_to_schema(
        stream_files(spark, path, batch_bytes), SCHEMAS[table_name], path, *columns
    )


def read_orders(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read each order's store ID, timestamp and status, plus any ``extra_columns``."""
    return read_table(
        spark,
        data_dir,
        "order_facts",
        "store_id",
        "ordered_at",
        "status",
        *extra_columns,
    )


def read_loaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders with ``loaded_at``, plus the load date column if the table has it."""
    path = table_path(data_dir, "order_facts")
    df = scan_files(spark, path)
    columns = ["store_id", "ordered_at", "status", "loaded_at"]
    return conform_to_schema(
        df,
        f"{SCHEMAS['order_facts']}, {LOAD_DATE_COLUMN} DATE",
        path,
        *columns,
        *{LOAD_DATE_COLUMN} & {*df.columns},
    )


def read_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read store-reported order counts, renaming ``summary_date`` to ``period``."""
    return read_table(spark, data_dir, "status_summary").withColumnRenamed(
        "summary_date", "period"
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all published forecasts, renaming ``forecast_date`` to ``period``."""
    return read_table(spark, data_dir, "forecast_archive").withColumnRenamed(
        "forecast_date", "period"
    )


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holiday calendar."""
    return read_table(spark, data_dir, "holiday_calendar")


def with_file_name_and_store(
    files_df: DataFrame, uri: Column, root: str, store_pattern: str = STORE_ID_PATTERN
) -> DataFrame:
    """Add ``file_name`` (``uri`` relative to ``root``) and the ``store_id`` extracted from it, or null if absent."""
    root_depth = (
        len(
            re.sub(
                _SCHEME_AND_HOST,
                "",
                HadoopDirectory(files_df.sparkSession, root).path(""),
            ).split("/")
        )
        - 1
    )
    # Escape "+" first: url_decode uses form encoding and would turn it into a space.
    parts = split(
        url_decode(
            replace(regexp_replace(uri, _SCHEME_AND_HOST, ""), lit("+"), lit("%2B"))
        ),
        "/",
    )
    relative_parts = F.slice(
        parts, least(lit(root_depth + 1), size(parts)), size(parts)
    )
    named_df = files_df.withColumn("file_name", array_join(relative_parts, "/"))
    return named_df.withColumn(
        "store_id", regexp_extract("file_name", store_pattern, 1).try_cast("long")
    )
