"""Tests comparing sketches, clustering and small models with exact results on the same data."""

import numpy as np
import pytest

from ordertide.operators.seasonality import cluster_stores_by_demand
from tests.support import collect_sorted_rows


def assert_near_rank(values, estimate, quantile, tolerance):
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    rank_tolerance = tolerance * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(values)
        <= max_rank + rank_tolerance
    )


@pytest.mark.parametrize(
    ("stores", "expected"), [(0, []), (1, [0]), (2, [0, 0]), (4, [0, 0, 1, 1])]
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, stores, expected):
    orders = spark.range(stores).selectExpr(
        "id AS store_id", "DATE '2025-01-01' + int(id / 2) AS period"
    )
    clusters = cluster_stores_by_demand(orders, min_orders=1, starts=1)
    assert collect_sorted_rows(clusters) == [
        (store_id, 1, cluster, 0) for store_id, cluster in enumerate(expected)
    ]
