"""Alerts for days on which a store's orders significantly exceed its published forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, hour, lit, minute

from ordertide.operators.joins import lookup_join
from ordertide.operators.runs import current_forecasts
from ordertide.operators.selection import latest, narrow_to_position
from ordertide.operators.series import select_countable_orders
from ordertide.session import cached, run_concurrently, materialize
from ordertide.settings import STORE_DAY_KEYS
from ordertide.sources.inputs import read_archive
from ordertide.sources.tables import BY_MONTH, Partitioning
from ordertide.streaming.job import BATCH_BYTES, StreamJob, append_once, is_behind


class ForecastOverrunDetector(StreamJob):
    """Raises an alert once a day's order count reaches ``factor`` times its forecast plus ``margin``.

    The alert includes the timestamp of the order that reached the threshold. A late-arriving order can move that
    earlier, so order timestamps are stored for days that have a forecast. They are read only for days that the
    batch updates and whose running total has reached the threshold.
    """

    COLUMNS = ("store_id", "ordered_at", "status")

    def __init__(
        self,
        forecasts: DataFrame,
        folder: str | None = None,
        partitioning: Partitioning = BY_MONTH,
        factor: int = 2,
        margin: int = 3,
    ) -> None:
        super().__init__(forecasts.sparkSession, folder)
        threshold = factor * greatest("total_forecast", lit(0)) + margin
        self.levels = materialize(
            forecasts.select(
                *STORE_DAY_KEYS, "total_forecast", threshold.alias("alert_level")
            )
        )
        self.totals = self.table("totals", partitioning)
        self.order_times = self.table("order_times", partitioning)
        self.alerts = self.table("alerts", partitioning)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_behind(self.alerts, batch_id):
            return
        keys = list(STORE_DAY_KEYS)
        with cached(
            select_countable_orders(batch).select(*keys, "ordered_at")
        ) as orders:
            batch_totals = materialize(
                orders.groupBy(keys)
                .agg(count("*").alias("total"))
                .join(self.levels, keys)
            )
            run_concurrently(
                self.spark,
                lambda: append_once(
                    self.order_times,
                    lookup_join(orders, batch_totals, keys, "left_semi"),
                    batch_id,
                ),
                lambda: self._add_totals(batch_totals.select(*keys, "total"), batch_id),
            )
        updated_totals = batch_totals.drop("total").join(
            self.totals.read(self.totals.partitions_of(batch_totals)), keys
        )
        with cached(
            updated_totals.filter(col("total") >= col("alert_level"))
        ) as overruns:
            alerts = with_threshold_reached_at(
                overruns,
                self.order_times.read(self.order_times.partitions_of(overruns)),
            )
            # A day's total only increases, so the alert with the highest total is the latest.
            self.alerts.merge(
                alerts, lambda df: latest(df, STORE_DAY_KEYS, ["total"]), batch=batch_id
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _add_totals(self, batch_totals: DataFrame, batch_id: int) -> None:
        if is_behind(self.totals, batch_id):
            total = F.sum("total").alias("total")
            self.totals.merge(
                batch_totals,
                lambda df: df.groupBy(*STORE_DAY_KEYS).agg(total),
                batch=batch_id,
            )


def with_threshold_reached_at(
    store_days: DataFrame, order_times: DataFrame
) -> DataFrame:
    """Add ``reached_at``, the timestamp at which each store's daily order count reached ``alert_level``.

    To avoid sorting a busy store's entire day, per-minute counts locate the minute in which the threshold was
    reached, and only that minute's orders are ranked.
    """
    orders = (
        lookup_join(order_times, store_days, STORE_DAY_KEYS)
        .groupBy(*store_days.columns, "ordered_at")
        .agg(count("*").alias("weight"))
        .withColumn("minute", 60 * hour("ordered_at") + minute("ordered_at"))
    )
    threshold_minutes = narrow_to_position(
        orders.withColumn("position", col("alert_level")), STORE_DAY_KEYS, "minute"
    )
    threshold_times = narrow_to_position(
        orders.join(threshold_minutes, [*STORE_DAY_KEYS, "minute"]),
        store_days.columns,
        "ordered_at",
    )
    return threshold_times.select(
        *store_days.columns, col("ordered_at").alias("reached_at")
    )


def stream_forecast_overruns(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream orders and alert when a store's daily count significantly exceeds its current forecast."""
    job = ForecastOverrunDetector(current_forecasts(read_archive(spark, data)), output)
    return job.catch_up(data, batch_bytes)
