"""Data quality checks that detect input the forecasts would silently miss and assess which series can be modeled."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    lower,
    sequence,
    when,
)

from ordertide.functions.dates import timestamp_to_date, month_start, seconds_between
from ordertide.functions.numbers import coalesce_zero, approx_quantiles
from ordertide.functions.predicates import (
    first_matching_condition,
    is_terminal_status,
    all_not_null,
)
from ordertide.operators.features import DAILY, Holidays, flag_holidays
from ordertide.operators.series import (
    select_countable_orders,
    summarize_statuses,
    series_window,
    skip_reason,
)
from ordertide.settings import (
    ORDER_STATUS_CODES,
    STORE_KEYS,
    STORE_DAY_KEYS,
    SUMMARY_STATUS_CODES,
    StatusCodes,
)


def profile_status_values(orders_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Profile the distinct status values in both sources. ``feeds`` is the daily metric each value maps to."""

    def profile_source(
        source: str, df: DataFrame, codes: StatusCodes, counts_toward_total: Column
    ) -> DataFrame:
        exact_matches = {
            metric: col("status") == code for metric, code in codes.by_metric().items()
        }
        target_metric = first_matching_condition(
            **exact_matches, total_only=counts_toward_total, nothing=lit(True)
        )
        statuses_df = summarize_statuses(df, count("*").alias("row_count"))
        return statuses_df.select(
            lit(source).alias("source"), "*", target_metric.alias("feeds")
        )

    dated_orders_df = orders_df.withColumn("period", timestamp_to_date("ordered_at"))
    return profile_source(
        "order_facts",
        dated_orders_df,
        ORDER_STATUS_CODES,
        is_terminal_status(ORDER_STATUS_CODES),
    ).unionByName(
        profile_source("status_summary", summary_df, SUMMARY_STATUS_CODES, lit(True))
    )


def check_series_readiness(
    series_df: DataFrame, stores_df: DataFrame, run_date: date
) -> DataFrame:
    """Assign a ``verdict`` to each store in either input. A series is stale if its entire forecast horizon has passed."""
    count_cols = {
        "series_days": "period",
        "delivered_days": "delivered",
        "cancelled_days": "cancelled",
    }
    coverage_df = series_df.groupBy(*STORE_KEYS).agg(
        F.min("period").alias("first_day"),
        F.max("period").alias("last_day"),
        *(count(column).alias(name) for name, column in count_cols.items()),
    )
    verdict = coalesce(
        skip_reason(*map(col, count_cols)),
        when(DAILY.horizon_end("last_day") <= run_date, "stale").otherwise("ready"),
    )
    return (
        coverage_df.join(stores_df.select(*STORE_KEYS), "store_id", "full")
        .fillna(0, list(count_cols))
        .withColumn("verdict", verdict)
        .select(
            *STORE_KEYS,
            "series_days",
            "first_day",
            "last_day",
            "delivered_days",
            "cancelled_days",
            "verdict",
        )
    )


def find_series_gaps(
    series_df: DataFrame, holidays: Holidays, min_days: int = 3
) -> DataFrame:
    """Find gaps of at least ``min_days`` without orders in each store's series, which row-based moving averages skip."""
    window = series_window()
    gaps_df = series_df.select(
        *STORE_KEYS,
        date_add("period", 1).alias("gap_start"),
        date_sub(lead("period").over(window), 1).alias("gap_end"),
        col("total").alias("total_before"),
        lead("total").over(window).alias("total_after"),
    ).filter(datediff("gap_end", "gap_start") + 1 >= min_days)
    return (
        flag_holidays(
            gaps_df.withColumn("period", explode(sequence("gap_start", "gap_end"))),
            holidays,
        )
        .groupBy(*gaps_df.columns)
        .agg(
            count("*").cast("int").alias("gap_days"),
            count_if("is_holiday").cast("int").alias("holiday_days"),
        )
        .select(
            *STORE_KEYS,
            "gap_start",
            "gap_end",
            "gap_days",
            "holiday_days",
            "total_before",
            "total_after",
        )
    )


def compare_summary_with_orders(
    summary_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Compare ``reported`` summary counts with ``recorded`` order counts per reporting store, month and metric."""
    metric = when(
        lower("status") == ORDER_STATUS_CODES.delivered.lower(), "delivered"
    ).otherwise("cancelled")
    reported_df = summary_df.filter(
        all_not_null("period") & is_terminal_status(SUMMARY_STATUS_CODES)
    )
    combined_df = reported_df.select(
        *STORE_DAY_KEYS, "status", col("quantity").alias("reported")
    ).unionByName(
        select_countable_orders(orders_df).select(
            *STORE_DAY_KEYS, "status", col("quantity").alias("recorded")
        ),
        allowMissingColumns=True,
    )
    sum_exprs = [
        coalesce_zero(F.sum(name)).alias(name) for name in ("reported", "recorded")
    ]
    abs_diff = F.abs(col("reported") - col("recorded"))
    return (
        combined_df.groupBy(*STORE_DAY_KEYS, metric.alias("metric"))
        .agg(*sum_exprs)
        .groupBy(*STORE_KEYS, month_start("period").alias("month_start"), "metric")
        .agg(
            *sum_exprs,
            count_if(abs_diff > 0).alias("differing_days"),
            F.max(abs_diff).alias("largest_gap"),
        )
        .join(summary_df.select(*STORE_KEYS).distinct(), "store_id")
    )


def measure_load_delay(
    orders_df: DataFrame, late_after_seconds: int = 86_400
) -> DataFrame:
    """Measure ingestion latency per order month. Quantiles are approximated with a mergeable sketch."""
    quantiles = {"p50_seconds": 0.5, "p975_seconds": 0.975, "p995_seconds": 0.995}
    return (
        orders_df.filter(all_not_null("ordered_at"))
        .withColumn("delay", seconds_between(col("ordered_at"), col("loaded_at")))
        .groupBy(month_start(timestamp_to_date("ordered_at")).alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("delay") > late_after_seconds).alias("late_rows"),
            *approx_quantiles("delay", quantiles),
        )
    )
