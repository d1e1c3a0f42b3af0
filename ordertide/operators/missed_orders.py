"""Point-in-time counts of the orders that each past forecast run had available or missed due to late arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from ordertide.functions.dates import timestamp_to_date
from ordertide.functions.numbers import coalesce_zero
from ordertide.operators.joins import lookup_join
from ordertide.operators.series import select_countable_orders
from ordertide.session import materialize
from ordertide.settings import STORE_KEYS


def count_orders_missed_by_runs(
    archive_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Count the orders placed before each run, per store, split into already loaded and late-arriving.

    To avoid joining every order to every run, timestamps are bucketed without crossing a run boundary, which
    allows aggregation before any shuffle. Each count is then assigned to the few runs that missed it and to the
    first run that had it available; a cumulative sum carries it forward to later runs.
    """
    runs_df = archive_df.select(*STORE_KEYS, "generated_at").distinct()
    schedules_df = materialize(
        runs_df.groupBy(*STORE_KEYS).agg(
            sort_array(collect_list("generated_at")).alias("runs")
        )
    )
    is_visible = col("run_no") == col("seen_by")
    order_date = timestamp_to_date("ordered_at")
    run_counts_df = (
        lookup_join(
            _count_between_runs(orders_df, archive_df),
            schedules_df,
            STORE_KEYS,
            items_per_row="size(runs)",
        )
        .withColumn("seen_by", _next_run_index("unseen_until"))
        .withColumn(
            "run_no", explode(sequence(_next_run_index("ordered_at"), col("seen_by")))
        )
        .groupBy(*STORE_KEYS, "run_no")
        .agg(
            F.sum(when(is_visible, col("count"))).alias("newly_known"),
            F.max(when(is_visible, order_date)).alias("newest_day"),
            F.sum(when(~is_visible, col("count"))).alias("missed_orders"),
            collect_set(when(~is_visible, order_date)).alias("days_missed"),
        )
    )
    cumulative_window = Window.partitionBy(*STORE_KEYS).orderBy("run_no")
    return (
        schedules_df.select(
            *STORE_KEYS, posexplode("runs").alias("run_no", "generated_at")
        )
        .join(run_counts_df, [*STORE_KEYS, "run_no"], "left")
        .select(
            *STORE_KEYS,
            "generated_at",
            coalesce_zero(F.sum("newly_known").over(cumulative_window)).alias(
                "known_orders"
            ),
            F.max("newest_day").over(cumulative_window).alias("last_known_day"),
            coalesce_zero("missed_orders").alias("missed_orders"),
            coalesce_zero(array_size("days_missed")).cast("long").alias("missed_days"),
            array_min("days_missed").alias("first_missed_day"),
        )
    )


def _count_between_runs(orders_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Count orders by store and bucketed timestamps. An order is visible to runs later than its ``unseen_until``."""
    runs_by_day = archive_df.groupBy(timestamp_to_date("generated_at").alias("run_day"))
    # At most 366 narrow rows a year, so this is safe to broadcast.
    run_days_df = broadcast(
        runs_by_day.agg(
            F.min("generated_at").alias("first"), F.max("generated_at").alias("last")
        )
    )
    unseen_until = greatest(
        "ordered_at", col("loaded_at") - expr("INTERVAL 1 MICROSECOND")
    )
    order_times_df = select_countable_orders(orders_df).select(
        *STORE_KEYS, "ordered_at", unseen_until.alias("unseen_until")
    )
    for col_name in ("ordered_at", "unseen_until"):
        # Round the timestamp down to the day's last run or to midnight, but never across a run.
        capped_ts = when(col(col_name) >= col("first"), least(col_name, "last"))
        bucketed_ts = coalesce(capped_ts, col("run_day").cast("timestamp_ntz"))
        joined_df = order_times_df.withColumn(
            "run_day", timestamp_to_date(col_name)
        ).join(run_days_df, "run_day", "left")
        order_times_df = joined_df.withColumn(col_name, bucketed_ts).select(
            *order_times_df.columns
        )
    return order_times_df.groupBy(*order_times_df.columns).count()


def _next_run_index(timestamp_col: str) -> Column:
    """Return the zero-based index of the store's first run after ``timestamp_col``."""
    return size(F.filter("runs", lambda run_ts: run_ts <= col(timestamp_col)))
