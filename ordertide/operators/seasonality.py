"""Seasonality analysis of store demand: calendar profiles, holiday effects and weekday clustering."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    get,
    inline,
    lag,
    lit,
    median,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    weekday,
    when,
)

from ordertide.functions.dates import CALENDAR_FIELDS
from ordertide.functions.numbers import array_mean, coalesce_zero
from ordertide.operators.features import Holidays, flag_holidays
from ordertide.operators.series import series_window
from ordertide.session import run_concurrently, materialize
from ordertide.settings import STORE_KEYS

WEEKDAYS = range(7)
PROFILES_PER_TASK = 500_000


def build_calendar_profile(
    totals_df: DataFrame, fields: tuple[str, ...] = ("weekday", "day_of_month", "month")
) -> DataFrame:
    """Aggregate gap-filled daily totals by calendar bucket. ``demand_index`` is the bucket mean divided by the store mean."""
    buckets = [
        struct(
            lit(name).alias("calendar_field"),
            CALENDAR_FIELDS[name]("period").alias("bucket"),
        )
        for name in fields
    ]
    field_window = Window.partitionBy(*STORE_KEYS, "calendar_field")
    store_mean = F.sum("orders").over(field_window) / F.sum("day_count").over(
        field_window
    )
    return (
        totals_df.select(*STORE_KEYS, "total", inline(array(*buckets)))
        .groupBy(*STORE_KEYS, "calendar_field", "bucket")
        .agg(
            count("*").alias("day_count"),
            avg("total").alias("mean_total"),
            median("total").alias("median_total"),
            F.sum("total").alias("orders"),
        )
        .withColumn("demand_index", col("mean_total") / store_mean)
        .drop("orders")
    )


def measure_holiday_effect(totals_df: DataFrame, holidays: Holidays) -> DataFrame:
    """Compare each holiday's total with the same weekday up to two weeks before and after, excluding other holidays."""
    non_holiday_total = when(~col("is_holiday"), col("total"))
    comparison_totals = array(
        *(
            lag(non_holiday_total, offset).over(series_window())
            for offset in (14, 7, -7, -14)
        )
    )
    return (
        flag_holidays(totals_df, holidays)
        .withColumn("nearby", comparison_totals)
        .filter("is_holiday")
        .select(
            *STORE_KEYS,
            col("period").alias("holiday_date"),
            "total",
            size(array_compact("nearby")).alias("comparison_days"),
            array_mean("nearby").alias("usual_total"),
        )
        .withColumn("lift", try_divide("total", "usual_total"))
    )


def count_orders_by_weekday(countable_orders_df: DataFrame) -> DataFrame:
    """Return each store's ``order_count`` and ``by_weekday``, an array of seven counts starting on Monday."""
    weekday_df = countable_orders_df.groupBy(
        *STORE_KEYS, weekday("period").alias("weekday")
    ).count()
    counts = [
        coalesce_zero(F.sum(when(col("weekday") == day, col("count"))))
        for day in WEEKDAYS
    ]
    return weekday_df.groupBy(*STORE_KEYS).agg(
        F.sum("count").alias("order_count"), array(*counts).alias("by_weekday")
    )


def cluster_stores_by_demand(
    countable_orders_df: DataFrame,
    num_clusters: int = 5,
    min_orders: int = 100,
    seed: int = 42,
    starts: int = 4,
) -> DataFrame:
    """Cluster stores by their weekday order distribution, keeping the best of several k-means initializations.

    Clusters are numbered in order of their lowest store ID. ``distance`` is the Euclidean distance to the centroid.
    """
    weekday_shares = transform(
        "by_weekday", lambda weekday_count: weekday_count / col("order_count")
    )
    profiles_df = materialize(
        count_orders_by_weekday(countable_orders_df)
        .filter(col("order_count") >= min_orders)
        .select(
            *STORE_KEYS,
            "order_count",
            weekday_shares.alias("shares"),
            array_to_vector(weekday_shares).alias("features"),
        )
    )
    store_count = profiles_df.count()
    if store_count < 2 or num_clusters < 2:
        clustered_df = profiles_df.withColumn("prediction", lit(0))
    else:
        # Partitioning and sort order depend only on the data, which makes the random initializations reproducible.
        num_partitions = math.ceil(store_count / PROFILES_PER_TASK)
        train_df = materialize(
            profiles_df.repartition(num_partitions, *STORE_KEYS)
            .sortWithinPartitions(*STORE_KEYS)
            .select("features")
        )
        # Unlike the block solver, the row solver handles having fewer distinct profiles than clusters.
        make_kmeans = partial(
            KMeans,
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=100,
            tol=1e-5,
            solver="row",
        )
        fit_jobs = (
            partial(make_kmeans(seed=seed + seed_offset).fit, train_df)
            for seed_offset in range(starts)
        )
        best_model = min(
            run_concurrently(countable_orders_df.sparkSession, *fit_jobs),
            key=lambda model: (
                model.summary.clusterSizes.count(0),
                round(model.summary.trainingCost, 9),
            ),
        )
        clustered_df = best_model.transform(profiles_df)

    centroids_df = clustered_df.groupBy("prediction").agg(
        F.min("store_id").alias("first_store"),
        array(*(avg(get("shares", day)) for day in WEEKDAYS)).alias("mean"),
    )
    numbered_centroids_df = (
        centroids_df.agg(
            sort_array(collect_list(struct("first_store", "prediction", "mean"))).alias(
                "clusters"
            )
        )
        .select(posexplode("clusters").alias("cluster_no", "cluster"))
        .select("cluster_no", "cluster.*")
    )
    distance = sqrt(
        sum(F.pow(get("shares", day) - get("mean", day), 2) for day in WEEKDAYS)
    )
    # ``numbered_centroids_df`` has one row per cluster, so it is safe to broadcast.
    return clustered_df.join(broadcast(numbered_centroids_df), "prediction").select(
        *STORE_KEYS, "order_count", "cluster_no", distance.alias("distance")
    )
