"""Validation, deduplication, change data capture (CDC) and incremental aggregation for the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ordertide.functions.dates import timestamp_to_date
from ordertide.functions.predicates import first_matching_condition, all_not_null
from ordertide.operators.joins import lookup_join
from ordertide.operators.selection import latest
from ordertide.operators.series import (
    select_countable_orders,
    pivot_statuses,
    sum_metrics,
)
from ordertide.session import materialize
from ordertide.settings import ORDER_STATUS_CODES, STORE_DAY_KEYS

ORDER_STATE_COLUMNS = ("store_id", "ordered_at", "status")
DELETE_OP = "D"


def find_incomplete_orders(orders_df: DataFrame) -> DataFrame:
    """Return rows with a null store, timestamp or status, with ``reason`` naming the first missing column."""
    reason = first_matching_condition(
        **{f"missing_{name}": col(name).isNull() for name in ORDER_STATE_COLUMNS}
    )
    return orders_df.filter(~all_not_null(*ORDER_STATE_COLUMNS)).withColumn(
        "reason", reason
    )


def deduplicate_orders(orders_df: DataFrame) -> DataFrame:
    """Keep the last loaded complete row per order and count its ``copies``. Ties are broken by column values."""
    sort_cols = ("loaded_at", "status", "ordered_at", "store_id")
    complete_df = orders_df.filter(all_not_null(*ORDER_STATE_COLUMNS)).select(
        "order_id", *sort_cols
    )
    return latest(
        complete_df, ["order_id"], sort_cols, count("*").alias("copies")
    ).select(
        "order_id",
        "store_id",
        timestamp_to_date("ordered_at").alias("order_date"),
        "status",
        "loaded_at",
        "copies",
    )


def to_versioned_orders(orders_df: DataFrame) -> DataFrame:
    """Convert orders to the schema of ``get_latest_changes``, as unchanged rows with a null ``change_id``."""
    cdc_defaults = {"change_id": lit(None).cast("long"), "is_deleted": lit(False)}
    return orders_df.select("order_id", *ORDER_STATE_COLUMNS).withColumns(cdc_defaults)


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return each order's state at its highest ``change_id`` in the change feed, regardless of arrival order."""
    is_deleted = col("op") == DELETE_OP
    # Null out the state of deleted orders so that tombstones are not counted even by readers that ignore the flag.
    state_cols = (
        when(~is_deleted, col(name)).alias(name) for name in ORDER_STATE_COLUMNS
    )
    states_df = changes_df.select(
        "order_id", *state_cols, "change_id", is_deleted.alias("is_deleted")
    )
    return latest(states_df, ["order_id"], ["change_id"])


def apply_changes(base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert changed orders, replacing all of their existing rows. Other rows are kept, including duplicates.

    Deleted orders keep a tombstone so that an older, late-arriving change cannot restore them.
    """
    updates_df = materialize(updates_df)
    return lookup_join(
        base_df, updates_df.select("order_id"), ["order_id"], "left_anti"
    ).unionByName(updates_df)


def newest_versions(versions: DataFrame) -> DataFrame:
    """Merge unchanged rows and change records of any age into the current state of every order."""
    updates_df = latest(
        versions.filter(col("change_id").isNotNull()), ["order_id"], ["change_id"]
    )
    return apply_changes(versions.filter(col("change_id").isNull()), updates_df)


def drop_tombstones(versions: DataFrame) -> DataFrame:
    """Filter out the tombstones of deleted orders and drop the ``is_deleted`` flag."""
    return versions.filter(~col("is_deleted")).drop("is_deleted")


def build_series_increment(orders_df: DataFrame) -> DataFrame:
    """Aggregate a batch of orders by store and day, with the first and last load time of each group."""
    return (
        select_countable_orders(orders_df)
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            count("*").alias("total"),
            *pivot_statuses(ORDER_STATUS_CODES),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def add_increments(increments: DataFrame) -> DataFrame:
    """Sum the partial aggregates from ``build_series_increment`` by store and day."""
    return increments.groupBy(*STORE_DAY_KEYS).agg(
        *sum_metrics(),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
