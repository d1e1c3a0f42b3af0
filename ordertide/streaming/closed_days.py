"""Final daily order counts, emitted once when a day closes."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from ordertide.functions.dates import timestamp_to_date
from ordertide.operators.series import select_countable_orders
from ordertide.session import run_concurrently, get_shuffle_partitions
from ordertide.settings import STORE_DAY_KEYS
from ordertide.sources.tables import BY_DAY, BY_MONTH
from ordertide.streaming.job import BATCH_BYTES, StreamJob, append_once, is_behind

ORDERS_PER_TASK = 500_000


def count_daily_orders(orders: DataFrame, max_rows: int) -> DataFrame:
    """Count rows and distinct orders per store and day. ``max_rows`` is an upper bound on the input size.

    Each task holds state for every distinct order it sees, so the rows are first repartitioned by order, with a
    partition count that scales with the input. This also mitigates skew from a single busy day.
    """
    num_partitions = max(
        get_shuffle_partitions(orders.sparkSession),
        math.ceil(max_rows / ORDERS_PER_TASK),
    )
    rows_per_order = (
        orders.repartition(num_partitions, *STORE_DAY_KEYS, "order_id")
        .groupBy(*STORE_DAY_KEYS, "order_id")
        .count()
    )
    return rows_per_order.groupBy(*STORE_DAY_KEYS).agg(
        F.sum("count").alias("row_count"), count("order_id").alias("distinct_orders")
    )


class ClosedDayCounter(StreamJob):
    """Counts a stream of orders by store and day. A day closes ``open_days`` days after it starts.

    Time advances with the maximum ``loaded_at`` seen. A row is late if it was loaded at or after its day's
    cutoff, which, unlike a watermark, does not depend on batch boundaries. An out-of-order row for a day that
    has already been emitted is also late. Late rows go to a side table; only open days are kept as state.
    """

    COLUMNS = ("order_id", *StreamJob.COLUMNS)

    def __init__(
        self, spark: SparkSession, folder: str | None = None, open_days: int = 4
    ) -> None:
        super().__init__(spark, folder)
        self.open_days = open_days
        self.closed = self.table("closed_days", BY_MONTH)
        self.late = self.table("late_orders", BY_MONTH)
        self.waiting = self.table("open_days", BY_DAY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_behind(self.waiting, batch_id):
            return
        emitted_through = date.fromisoformat(
            self.waiting.progress().get("closed_through", str(date.min))
        )
        max_load_date, row_count = batch.agg(
            F.max(timestamp_to_date("loaded_at")), count("*")
        ).first()
        closed_through = (
            max(emitted_through, max_load_date - timedelta(self.open_days))
            if max_load_date
            else emitted_through
        )
        closing_days = [
            day for day in self.waiting.partitions() if day <= str(closed_through)
        ]

        period = col("period")
        orders = select_countable_orders(batch)
        is_late = (
            datediff(timestamp_to_date("loaded_at"), period) >= self.open_days
        ) | (period <= str(emitted_through))
        on_time_orders = orders.filter(~is_late).select(*STORE_DAY_KEYS, "order_id")
        closing_orders = on_time_orders.filter(period <= str(closed_through))
        if closing_days:
            buffered_orders = self.waiting.read(closing_days)
            closing_orders = closing_orders.unionByName(buffered_orders)
            row_count = row_count + buffered_orders.count()
        counts = count_daily_orders(closing_orders, row_count)
        run_concurrently(
            self.spark,
            lambda: append_once(self.closed, counts, batch_id),
            lambda: append_once(
                self.late, orders.filter(is_late).drop("quantity"), batch_id
            ),
        )
        open_day_orders = on_time_orders.filter(period > str(closed_through))
        self.waiting.append(
            open_day_orders,
            dropping=closing_days,
            batch=batch_id,
            closed_through=str(closed_through),
        )

    def result(self) -> DataFrame:
        return self.closed.read()


def stream_closed_days(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream orders and emit each store's daily count once, three days after the day ends."""
    return ClosedDayCounter(spark, output).catch_up(data, batch_bytes)
