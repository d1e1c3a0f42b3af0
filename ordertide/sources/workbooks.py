"""Read .xlsx workbooks into DataFrames. Executors decode the files; Spark expressions cast and validate the cells."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertide.functions.parsing import (
    SERIAL_DATE_EPOCH,
    parse_integer,
    parse_iso_date,
    parse_serial_date,
    whole_number,
)
from ordertide.functions.predicates import first_matching_condition
from ordertide.session import repartition_for_compute
from ordertide.settings import SUMMARY_HEADERS
from ordertide.sources.inputs import STORE_ID_PATTERN, with_file_name_and_store
from ordertide.sources.xlsx import NUMBER, TEXT, read_first_sheet

ROWS_PER_BATCH = 20_000

_DECODED_SCHEMA = "sheet_row INT, cells ARRAY<STRUCT<kind: STRING, text: STRING>>, counts_from_1904 BOOLEAN, error STRING"


def read_workbook_folder(
    spark: SparkSession, path: str, store_pattern: str = STORE_ID_PATTERN
) -> DataFrame:
    """Read one workbook, or a directory recursively, into the ``summary_workbooks`` schema.

    ``workbook_id`` is a hash of the file's relative path.
    """
    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.[xX][lL][sS][xX]", recursiveFileLookup=True
    )
    non_empty_df = with_file_name_and_store(
        files_df, col("_metadata.file_path"), path, store_pattern
    )
    # The reader lists empty files but returns no rows for them. Add them back so they can be reported to their senders.
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    )
    empty_files_df = with_file_name_and_store(
        listing_df, col("uri"), path, store_pattern
    ).join(non_empty_df, "file_name", "left_anti")
    return non_empty_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        xxhash64("file_name").alias("workbook_id"),
        "store_id",
        "file_name",
        col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        col("content").alias("file_bytes"),
    )


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload for each file name. Selecting it reads only names and IDs, not file contents."""
    return uploads_df.join(
        _get_latest_upload_ids(uploads_df), "workbook_id", "left_semi"
    )


def _get_latest_upload_ids(uploads_df: DataFrame) -> DataFrame:
    return (
        uploads_df.groupBy("file_name")
        .agg(F.max("workbook_id").alias("workbook_id"))
        .select("workbook_id")
    )


def decode_sheets(uploads_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Replace each upload's ``file_bytes`` with the raw ``cells`` of its first sheet.

    Every upload yields a header row (``sheet_row`` 1) with its headers, or with the ``error`` if it is
    unreadable. If all required ``headers`` are present, each later row with a value in any of those columns
    is also returned, with only those columns' cells.
    """
    passthrough_schema = uploads_df.drop("file_bytes").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_DECODED_SCHEMA)])
    arrow_type = pa.struct(to_arrow_schema(schema))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for upload, content in zip(
                batch.drop_columns("file_bytes").to_pylist(), batch["file_bytes"]
            ):
                rows += [
                    (*upload.values(), *row)
                    for row in _decode_sheet_rows(content.as_py(), headers)
                ]
                if len(rows) >= ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))
                    rows = []
        yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    return repartition_for_compute(uploads_df, "workbook_id").mapInArrow(
        decode_batches, schema
    )


def _decode_sheet_rows(content: bytes | None, headers: Sequence[str]) -> list[tuple]:
    header_cells, columns, rows = [], [], []
    try:
        sheet = read_first_sheet(content or b"")
        for row_number, cells in sheet.rows:
            if row_number == 1:
                header_cells = [cells[column] for column in sorted(cells)]
                first_column_by_header = {
                    cells[column][1]: column for column in sorted(cells, reverse=True)
                }
                columns = (
                    [first_column_by_header[header] for header in headers]
                    if first_column_by_header.keys() >= set(headers)
                    else []
                )
            elif any(selected_cells := [cells.get(column) for column in columns]):
                rows.append((row_number, selected_cells, sheet.counts_from_1904, None))
    except MemoryError:
        raise
    except Exception as error:
        # Malformed files can raise any exception, and one bad upload must not fail the whole job.
        return [(1, None, None, f"{type(error).__name__}: {error}")]
    return [(1, header_cells, sheet.counts_from_1904, None), *rows]


def cell_text(position: int, kind: str | None = None) -> Column:
    """Return the raw text of a decoded cell, or null if the cell is empty or not of the given ``kind``."""
    cell = get("cells", position)
    return cell["text"] if kind is None else when(cell["kind"] == kind, cell["text"])


def _first_missing_header() -> Column:
    return coalesce(
        *(
            when(~array_contains("cells.text", header), header)
            for header in SUMMARY_HEADERS
        )
    )


def _file_problem() -> Column:
    return first_matching_condition(
        unreadable=col("error").isNotNull(),
        missing_header=_first_missing_header().isNotNull(),
    )


def parse_summary_workbooks(uploads_df: DataFrame) -> DataFrame:
    """Parse each workbook into a header row and typed data rows, including invalid ones.

    ``problem`` is null for accepted rows, ``unreadable`` or ``missing_header`` for file-level errors, and ``date``
    or ``quantity`` for row-level errors. On rejected and header rows, ``detail`` holds the error or raw cell values.
    """
    epoch = when(col("counts_from_1904"), date(1904, 1, 1)).otherwise(SERIAL_DATE_EPOCH)
    is_data_row = col("sheet_row") > 1
    parsed_columns = {
        "period": coalesce(
            parse_serial_date(cell_text(0, NUMBER), epoch),
            parse_iso_date(cell_text(0, TEXT)),
        ),
        "status": cell_text(1),
        "quantity": coalesce(
            whole_number(cell_text(2, NUMBER)), parse_integer(cell_text(2, TEXT))
        ),
    }
    detail = coalesce("error", to_json("cells.text"))
    row_reject_reason = first_matching_condition(
        date=col("period").isNull(),
        quantity=col("quantity").isNull() & cell_text(2).isNotNull(),
    )
    return (
        decode_sheets(
            uploads_df.select("workbook_id", "store_id", "file_name", "file_bytes"),
            SUMMARY_HEADERS,
        )
        .withColumns(
            {name: when(is_data_row, value) for name, value in parsed_columns.items()}
        )
        .withColumn(
            "problem", when(is_data_row, row_reject_reason).otherwise(_file_problem())
        )
        .withColumn("detail", when(~is_data_row | col("problem").isNotNull(), detail))
        .drop("cells", "counts_from_1904", "error")
    )


def reject_files_without_store(parsed_df: DataFrame) -> DataFrame:
    """For files with no ``store_id``, keep only the header row and set its ``problem`` to ``no_store``."""
    has_store = col("store_id").isNotNull()
    reject_reason = when(has_store, col("problem")).otherwise("no_store")
    return parsed_df.where(has_store | (col("sheet_row") == 1)).withColumn(
        "problem", reject_reason
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid data rows of parsed workbooks as summary records."""
    columns = ("workbook_id", "sheet_row", "store_id", "period", "status", "quantity")
    return parsed_df.where((col("sheet_row") > 1) & col("problem").isNull()).select(
        *columns
    )


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files and rows of parsed workbooks, with the rejection reason."""
    columns = ("workbook_id", "sheet_row", "store_id", "file_name", "problem", "detail")
    return parsed_df.where(col("problem").isNotNull()).select(*columns)


def count_header_layouts(parsed_df: DataFrame) -> DataFrame:
    """Count the parsed workbooks for each distinct header row."""
    headers_df = parsed_df.where(
        (col("sheet_row") == 1) & ~col("problem").eqNullSafe("unreadable")
    )
    return headers_df.groupBy(col("detail").alias("headers")).agg(
        count("*").alias("file_count")
    )


def audit_workbooks(uploads_df: DataFrame) -> DataFrame:
    """Return one row per upload with its ``is_current`` flag, validation outcome, headers, and row and status counts."""
    is_header = col("sheet_row") == 1
    is_valid = col("problem").isNull()
    decoded_df = decode_sheets(
        uploads_df.select("workbook_id", "store_id", "file_bytes"), SUMMARY_HEADERS
    )
    audit_df = decoded_df.groupBy("workbook_id", "store_id").agg(
        F.max(when(is_header, _file_problem())).alias("problem"),
        F.max(when(is_header, array_join("cells.text", "|"))).alias("headers"),
        F.max(when(is_header, _first_missing_header())).alias("first_missing"),
        count_if(~is_header).alias("data_rows"),
        count_distinct(when(~is_header, cell_text(1))).alias("status_count"),
    )
    return audit_df.join(
        _get_latest_upload_ids(uploads_df).withColumn("is_current", lit(True)),
        "workbook_id",
        "left",
    ).select(
        "workbook_id",
        "store_id",
        col("is_current").isNotNull().alias("is_current"),
        coalesce("problem", lit("ok")).alias("outcome"),
        "headers",
        "first_missing",
        *(
            when(is_valid, col(name)).alias(name)
            for name in ("data_rows", "status_count")
        ),
    )
