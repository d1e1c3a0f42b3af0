"""Ingest uploads, text files, raw orders and order changes into typed tables."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ordertide.functions.dates import timestamp_ntz_literal
from ordertide.functions.predicates import first_matching_condition
from ordertide.operators import orders as order_tables
from ordertide.operators.date_guessing import infer_dates
from ordertide.session import cached, run_concurrently, materialize, new_scratch_path
from ordertide.settings import METRICS, STORE_DAY_KEYS
from ordertide.sources import lines, workbooks
from ordertide.sources.inputs import (
    LOAD_DATE_COLUMN,
    read_loaded_orders,
    read_orders,
    read_table,
)
from ordertide.sources.plain_tables import publish
from ordertide.sources.tables import BY_MONTH, BY_ORDER_BLOCK, Partitioning, Table

BY_ORDER_MONTH = Partitioning("order_month", "trunc(order_date, 'month')")


def _publish_with_quarantine(
    valid_df: DataFrame,
    rejected_df: DataFrame,
    output: str,
    name: str,
    partitioning: Partitioning | None = None,
) -> list[DataFrame]:
    writes = partial(publish, valid_df, f"{output}/{name}", partitioning), partial(
        publish, rejected_df, f"{output}/quarantine"
    )
    return run_concurrently(valid_df.sparkSession, *writes)


def _read_uploads(spark: SparkSession, data: str, files: str | None) -> DataFrame:
    return (
        workbooks.read_workbook_folder(spark, files)
        if files
        else read_table(spark, data, "summary_workbooks")
    )


def _read_lines(spark: SparkSession, data: str, files: str | None) -> DataFrame:
    return (
        lines.read_line_folder(spark, files)
        if files
        else read_table(spark, data, "summary_csv_lines")
    )


def ingest_summary_workbooks(
    spark: SparkSession, data: str, output: str | None = None, files: str | None = None
) -> DataFrame:
    """Write a typed summary table from the uploads or the ``files`` directory, and quarantine invalid records."""
    output = output or new_scratch_path(spark, "workbook-summary")
    uploads = workbooks.get_latest_uploads(_read_uploads(spark, data, files))
    with cached(
        workbooks.reject_files_without_store(workbooks.parse_summary_workbooks(uploads))
    ) as parsed:
        valid_df = workbooks.get_accepted_rows(parsed)
        rejected_df = workbooks.get_rejected_rows(parsed)
        return _publish_with_quarantine(valid_df, rejected_df, output, "summary")[0]


def audit_summary_workbooks(
    spark: SparkSession, data: str, files: str | None = None
) -> DataFrame:
    """Report which uploads are unreadable, mislabelled or superseded, and the columns each contains."""
    return workbooks.audit_workbooks(_read_uploads(spark, data, files))


def ingest_summary_csv(
    spark: SparkSession, data: str, output: str | None = None, files: str | None = None
) -> DataFrame:
    """Write a typed summary table from raw CSV lines or the ``files`` directory, and quarantine invalid lines.

    Returns the parse result for every data line.
    """
    output = output or new_scratch_path(spark, "csv-summary")
    with cached(lines.parse_summary_lines(_read_lines(spark, data, files))) as parsed:
        valid_df = parsed.filter(col("problem").isNull()).drop("raw_line", "problem")
        rejected_df = parsed.filter(col("problem").isNotNull()).select(
            "line_id", "store_id", "raw_line", "problem"
        )
        summary, quarantine = _publish_with_quarantine(
            valid_df, rejected_df, output, "summary"
        )
    return summary.unionByName(quarantine.drop("raw_line"), allowMissingColumns=True)


def guess_summary_dates(
    spark: SparkSession, data: str, files: str | None = None
) -> DataFrame:
    """Infer each summary line's date from mixed formats, resolving ambiguous dates with the sender's usual format."""
    return infer_dates(lines.filter_data_lines(_read_lines(spark, data, files)))


def land_order_facts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated orders to a table partitioned by month, and quarantine incomplete rows."""
    output = output or new_scratch_path(spark, "landed-orders")
    raw_orders = read_orders(spark, data, "order_id", "loaded_at")
    valid_df = order_tables.deduplicate_orders(raw_orders)
    rejected_df = order_tables.find_incomplete_orders(raw_orders)
    return _publish_with_quarantine(
        valid_df, rejected_df, output, "orders", BY_ORDER_MONTH
    )[0]


def merge_changes(table: Table, changes: DataFrame) -> None:
    """Merge a change feed into a table of order versions. Duplicate and stale changes have no effect."""
    table.merge(order_tables.get_latest_changes(changes), order_tables.newest_versions)


def merge_order_changes(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the order table.

    The first merge bootstraps the table from the raw orders. Later merges rewrite only the affected order ID partitions.
    """
    table = Table(
        spark,
        f"{output or new_scratch_path(spark, 'merged-orders')}/orders",
        BY_ORDER_BLOCK,
    )
    changes = read_table(spark, data, "order_changes")
    if table.exists():
        merge_changes(table, changes)
    else:
        base_orders = order_tables.to_versioned_orders(
            read_orders(spark, data, "order_id")
        )
        table.replace(
            order_tables.apply_changes(
                base_orders, order_tables.get_latest_changes(changes)
            )
        )
    return order_tables.drop_tombstones(table.read())


def refresh_series(
    table: Table, orders: DataFrame, loaded_before: datetime | None = None
) -> None:
    """Merge orders loaded since the last refresh, including late-arriving ones, into the daily store series.

    Loading must be complete up to ``loaded_before``, which defaults to just after the latest counted order's load time.
    This watermark is committed with the counts, so no order is counted twice. Orders are scanned once and,
    if they are partitioned by load date, partitions before the previous watermark's date are pruned.
    """
    watermark = (
        datetime.fromisoformat(table.progress()["loaded_before"])
        if table.exists()
        else datetime.min
    )
    if table.exists() and loaded_before is not None and loaded_before <= watermark:
        return
    new_orders = orders.filter(col("loaded_at") >= timestamp_ntz_literal(watermark))
    if LOAD_DATE_COLUMN in orders.columns:
        new_orders = new_orders.filter(col(LOAD_DATE_COLUMN) >= str(watermark.date()))
    if loaded_before is not None:
        new_orders = new_orders.filter(
            col("loaded_at") < timestamp_ntz_literal(loaded_before)
        )
    increment = materialize(order_tables.build_series_increment(new_orders))
    if loaded_before is None:
        max_loaded_at = increment.agg(F.max("last_loaded_at").cast("string")).first()[0]
        loaded_before = (
            datetime.fromisoformat(max_loaded_at) + timedelta(microseconds=1)
            if max_loaded_at
            else watermark
        )
    if loaded_before > watermark or not table.exists():
        table.merge(
            increment,
            order_tables.add_increments,
            loaded_before=loaded_before.isoformat(),
        )


def refresh_daily_series(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    increment_from: datetime = datetime(2025, 8, 1),
) -> DataFrame:
    """Build the stored daily series up to ``increment_from``, then merge in all orders loaded since.

    The ``effect`` column shows whether the increment inserted each row, updated it or left it unchanged.
    """
    table = Table(
        spark, f"{output or new_scratch_path(spark, 'daily-series')}/series", BY_MONTH
    )
    orders = read_loaded_orders(spark, data)
    increment_start = timestamp_ntz_literal(increment_from)
    refresh_series(table, orders, increment_from)
    refresh_series(table, orders)
    effect = first_matching_condition(
        inserted=col("first_loaded_at") >= increment_start,
        updated=col("last_loaded_at") >= increment_start,
        kept=lit(True),
    )
    return table.read().select(*STORE_DAY_KEYS, *METRICS, effect.alias("effect"))
