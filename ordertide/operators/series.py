"""Aggregate orders and status summaries into daily and weekly series of total, delivered and cancelled orders.

A summary has ``period``, ``status`` and ``quantity``; a series has ``period`` and the three metrics.
``keys`` are the columns that identify a series.

Raw rows are shuffled only by aggregations, which Spark partially computes on the map side. After that a series
has at most one row per calendar day, however skewed the orders are, so window partitions stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from ordertide.functions.dates import timestamp_to_date, week_ending
from ordertide.functions.numbers import coalesce_zero
from ordertide.functions.predicates import (
    first_matching_condition,
    is_terminal_status,
    all_not_null,
)
from ordertide.session import repartition_for_compute
from ordertide.settings import (
    METRICS,
    ORDER_STATUS_CODES,
    STORE_KEYS,
    SUMMARY_STATUS_CODES,
    StatusCodes,
)


def series_window(keys: Sequence[str] = STORE_KEYS) -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending period."""
    return Window.partitionBy(*keys).orderBy("period")


def day_range_window(
    keys: Sequence[str], start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a per-series range window between two day offsets from the current row; negative means earlier."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date("period"))
        .rangeBetween(start_offset, end_offset)
    )


def select_countable_orders(
    orders: DataFrame,
    keys: Sequence[str] = STORE_KEYS,
    codes: StatusCodes = ORDER_STATUS_CODES,
) -> DataFrame:
    """Return delivered and cancelled orders with non-null timestamp and keys, as summary rows of quantity 1."""
    countable_orders = orders.filter(
        all_not_null(*keys, "ordered_at") & is_terminal_status(codes)
    )
    return countable_orders.withColumns(
        {"period": timestamp_to_date("ordered_at"), "quantity": lit(1)}
    )


def count_orders(orders: DataFrame, keys: Sequence[str] = STORE_KEYS) -> DataFrame:
    """Count orders per series, day and raw status value. Rows are not deduplicated."""
    return (
        orders.filter(all_not_null(*keys, "ordered_at", "status"))
        .groupBy(*keys, timestamp_to_date("ordered_at").alias("period"), "status")
        .agg(count("*").alias("quantity"))
    )


def summarize_statuses(summary: DataFrame, measure: Column) -> DataFrame:
    """Return the aggregate ``measure`` and the first and last day for each distinct status, including null."""
    return summary.groupBy("status").agg(
        measure, F.min("period").alias("first_day"), F.max("period").alias("last_day")
    )


def pivot_statuses(codes: StatusCodes) -> list[Column]:
    """Return ``delivered`` and ``cancelled`` aggregates by exact status match, null if the status is absent."""
    return [
        F.sum(when(col("status") == code, coalesce_zero("quantity"))).alias(metric)
        for metric, code in codes.by_metric().items()
    ]


def daily_series(
    summary: DataFrame,
    keys: Sequence[str] = STORE_KEYS,
    codes: StatusCodes = SUMMARY_STATUS_CODES,
) -> DataFrame:
    """Aggregate to one row per series and day with data. ``total`` includes every status, recognized or not."""
    total = F.sum(coalesce_zero("quantity")).alias("total")
    return (
        summary.filter(all_not_null("period"))
        .groupBy(*keys, "period")
        .agg(total, *pivot_statuses(codes))
    )


def build_order_series(
    orders: DataFrame, keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Build the daily series of countable orders in a single aggregation."""
    return daily_series(select_countable_orders(orders, keys), keys, ORDER_STATUS_CODES)


def sum_metrics() -> list[Column]:
    """Return a sum aggregate for each metric, aliased to the metric name."""
    return [F.sum(metric).alias(metric) for metric in METRICS]


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    step_days: int = 1,
    end_date: Column | str = "period",
) -> DataFrame:
    """Zero-fill ``value_col`` for periods missing within each series' date range, flagging them ``is_filled``.

    Each row is exploded into the periods up to the next row, which avoids a calendar join. A later
    ``end_date`` extends the range past the last row.
    """
    fill_until = coalesce(
        date_sub(lead("period").over(series_window(keys)), step_days), end_date
    )
    offsets = sequence(lit(0), datediff("until", "period"), lit(step_days))
    is_filled = col("offset") > 0
    return (
        df.withColumn("until", fill_until)
        .withColumn("offset", explode(offsets))
        .select(
            *keys,
            date_add("period", "offset").alias("period"),
            when(is_filled, 0).otherwise(col(value_col)).alias(value_col),
            is_filled.alias("is_filled"),
        )
    )


def compute_daily_totals(orders: DataFrame) -> DataFrame:
    """Return each store's daily total of countable orders, zero-filled between its first and last day."""
    return fill_gaps(
        repartition_for_compute(build_order_series(orders), *STORE_KEYS),
        STORE_KEYS,
        "total",
    ).drop("is_filled")


def sum_by_week_and_status(
    summary: DataFrame, keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Sum quantities per series, status and week, zero-filling missing weeks within each status's date range."""
    weekly_df = (
        summary.filter(all_not_null("period", "status"))
        .groupBy(*keys, "status", week_ending("period").alias("period"))
        .agg(F.sum(coalesce_zero("quantity")).alias("quantity"))
    )
    return fill_gaps(weekly_df, [*keys, "status"], "quantity", step_days=7)


def pivot_weekly_statuses(
    weekly_df: DataFrame,
    keys: Sequence[str] = STORE_KEYS,
    codes: StatusCodes = SUMMARY_STATUS_CODES,
) -> DataFrame:
    """Pivot to one row per series and week covered by any status. A status is null outside its date range."""
    return weekly_df.groupBy(*keys, "period").agg(*pivot_statuses(codes))


def with_weekly_total(weekly_df: DataFrame) -> DataFrame:
    """Add ``total`` as delivered plus cancelled, filling nulls with 0. Unlike daily totals, it omits other statuses."""
    delivered = coalesce_zero("delivered")
    cancelled = coalesce_zero("cancelled")
    non_metric_cols = [name for name in weekly_df.columns if name not in METRICS]
    return weekly_df.withColumns(
        {"total": delivered + cancelled, "delivered": delivered, "cancelled": cancelled}
    ).select(*non_metric_cols, *METRICS)


def weekly_series(
    summary: DataFrame,
    keys: Sequence[str] = STORE_KEYS,
    codes: StatusCodes = SUMMARY_STATUS_CODES,
) -> DataFrame:
    """Aggregate a summary into weeks ending on Monday. Weeks outside every status's date range are omitted."""
    return with_weekly_total(
        pivot_weekly_statuses(sum_by_week_and_status(summary, keys), keys, codes)
    )


def require_statuses(summary: DataFrame, codes: StatusCodes) -> None:
    """Raise ``ValueError`` naming the metric if no dated row exactly matches its status code."""
    status_totals = (
        summary.filter(all_not_null("period")).agg(*pivot_statuses(codes)).first()
    )
    for metric, code in codes.by_metric().items():
        if status_totals[metric] is None:
            raise ValueError(
                f'cannot forecast "{metric}": the status "{code}" never occurs'
            )


def skip_reason(
    periods: Column, delivered_periods: Column, cancelled_periods: Column
) -> Column:
    """Return the reason a series with these period counts cannot be modelled, or null if it is eligible."""
    return first_matching_condition(
        no_orders=periods == 0,
        no_delivered=delivered_periods == 0,
        no_cancelled=cancelled_periods == 0,
        too_short=periods == 1,
    )


def find_ineligible_series(
    series: DataFrame, keys: Sequence[str] = STORE_KEYS
) -> DataFrame:
    """Return the keys and ``reason`` for series that cannot be modelled. Absent statuses must still be null."""
    reason = skip_reason(*map(count, ("period", "delivered", "cancelled")))
    return (
        series.groupBy(*keys).agg(reason.alias("reason")).filter(all_not_null("reason"))
    )
