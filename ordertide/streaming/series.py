"""Daily series, weekly series and moving averages, updated incrementally from orders and status summaries.

Each batch is aggregated to one row per store and period before it is merged into the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    collect_list,
    desc,
    expr,
    inline,
    row_number,
    struct,
    when,
)

from ordertide.functions.dates import week_ending
from ordertide.functions.predicates import all_not_null
from ordertide.operators.features import MOVING_AVERAGE_WINDOWS
from ordertide.operators.orders import add_increments, build_series_increment
from ordertide.operators.series import (
    daily_series,
    pivot_statuses,
    sum_metrics,
    with_weekly_total,
)
from ordertide.settings import METRICS, STORE_KEYS, STORE_DAY_KEYS, SUMMARY_STATUS_CODES
from ordertide.sources.tables import (
    DEFAULT_BUCKETS,
    BY_MONTH,
    Partitioning,
    hash_partitioning,
)
from ordertide.streaming.job import BATCH_BYTES, StreamJob, is_behind

_SUMMARY_COLUMNS = ("store_id", "summary_date", "status", "quantity")


class DailySeries(StreamJob):
    """Maintains each store's daily total, delivered and cancelled counts from a stream of orders."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        partitioning: Partitioning = BY_MONTH,
    ) -> None:
        super().__init__(spark, folder)
        self.series = self.table("series", partitioning)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_behind(self.series, batch_id):
            self.series.merge(
                build_series_increment(batch), add_increments, batch=batch_id
            )

    def result(self) -> DataFrame:
        return self.series.read().drop("first_loaded_at")


class WeeklySums(StreamJob):
    """Maintains each store's weekly delivered and cancelled sums from a stream of status summaries and corrections.

    A week's reported days are stored as a bitmask with one bit per weekday, so merging never counts a day twice.
    """

    SOURCE, COLUMNS = "status_summary", _SUMMARY_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        partitioning: Partitioning = BY_MONTH,
    ) -> None:
        super().__init__(spark, folder)
        self.weeks = self.table("weeks", partitioning)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_behind(self.weeks, batch_id):
            return
        day_bits = bit_or("day_bits").alias("day_bits")
        weekly_sums = (
            batch.withColumnRenamed("summary_date", "period")
            .filter(
                all_not_null("period")
                & col("status").isin(*SUMMARY_STATUS_CODES.by_metric().values())
            )
            .withColumns(
                {
                    "day_bits": expr("shiftleft(1, weekday(period))"),
                    "period": week_ending("period"),
                }
            )
            .groupBy(*STORE_DAY_KEYS)
            .agg(day_bits, *pivot_statuses(SUMMARY_STATUS_CODES))
        )
        self.weeks.merge(
            with_weekly_total(weekly_sums),
            lambda df: df.groupBy(*STORE_DAY_KEYS).agg(day_bits, *sum_metrics()),
            batch=batch_id,
        )

    def result(self) -> DataFrame:
        return self.weeks.read().select(
            *STORE_DAY_KEYS, *METRICS, bit_count("day_bits").alias("reported_days")
        )


class MovingAverages(StreamJob):
    """Maintains each store's latest moving averages from a stream of status summaries.

    Each store's row holds its seven latest days. Days are never deleted, so a day evicted from this window is
    never needed again, and the state stays bounded however long the stream runs. Each batch rewrites the buckets
    that its stores hash to, so set ``buckets`` to several times the number of stores per batch.
    """

    SOURCE, COLUMNS = "status_summary", _SUMMARY_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        self.features = self.table("features", hash_partitioning("store_id", buckets))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_behind(self.features, batch_id):
            daily_metrics = daily_series(
                batch.withColumnRenamed("summary_date", "period")
            )
            self.features.merge(
                _compute_latest_moving_averages(daily_metrics),
                _merge_moving_average_state,
                batch=batch_id,
            )

    def result(self) -> DataFrame:
        return self.features.read().drop("days")


def _compute_latest_moving_averages(daily_metrics: DataFrame) -> DataFrame:
    recency_rank = col("age")
    averages = [
        avg(when(recency_rank <= window_size, col(metric))).alias(f"{metric}_{name}")
        for metric in METRICS
        for name, window_size in MOVING_AVERAGE_WINDOWS.items()
    ]
    return (
        daily_metrics.withColumn(
            "age",
            row_number().over(Window.partitionBy(*STORE_KEYS).orderBy(desc("period"))),
        )
        .filter(recency_rank <= max(MOVING_AVERAGE_WINDOWS.values()))
        .groupBy(*STORE_KEYS)
        .agg(
            F.max("period").alias("last_day"),
            *averages,
            collect_list(struct("period", *METRICS)).alias("days"),
        )
    )


def _merge_moving_average_state(stores: DataFrame) -> DataFrame:
    return _compute_latest_moving_averages(
        stores.select(*STORE_KEYS, inline("days"))
        .groupBy(*STORE_DAY_KEYS)
        .agg(*sum_metrics())
    )


def stream_daily_series(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream orders and update each store's daily counts."""
    return DailySeries(spark, output).catch_up(data, batch_bytes)


def stream_weekly_sums(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream status summaries and update each store's weekly series."""
    return WeeklySums(spark, output).catch_up(data, batch_bytes)


def stream_moving_averages(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Stream status summaries and update each store's latest moving averages for scoring."""
    return MovingAverages(spark, output, buckets).catch_up(data, batch_bytes)
