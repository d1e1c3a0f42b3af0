"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from ordertide.operators.joins import lookup_join
from ordertide.session import cached, materialize

# There are far fewer edges than documents, so derive the partition count from the edge count.
_EDGES_PER_TASK = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges between ``a`` and ``b``.

    Root nodes are omitted from the output. The number of iterations is logarithmic in the size of the largest
    component, and no step collects a node's adjacency list.
    """
    edges = input_edges.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("smaller")
    )
    edges = materialize(edges.distinct())
    num_partitions = max(
        input_edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // _EDGES_PER_TASK,
    )
    node = col("node")
    smaller = col("smaller")
    parent = col("parent")

    def find_parents(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("node")
            .agg(F.min("smaller").alias("parent"))
            .coalesce(num_partitions)
        )

    while True:
        edges = edges.coalesce(num_partitions)
        # Large-star: connect each node's larger neighbors to its smallest neighbor.
        with cached(
            find_parents(edges).withColumnRenamed("node", "smaller")
        ) as parents:
            large_star = lookup_join(edges, parents, ["smaller"], "left")
            large_star = materialize(
                large_star.select(
                    node,
                    coalesce(parent, smaller).alias("smaller"),
                    parent.isNotNull().alias("moved"),
                )
            )
        # Small-star: connect each node's other smaller neighbors to its smallest neighbor.
        with cached(find_parents(large_star)) as parents:
            small_star = lookup_join(large_star, parents, ["node"]).select(
                when(smaller == parent, node).otherwise(smaller).alias("node"),
                parent.alias("smaller"),
                (col("moved") | (smaller != parent)).alias("moved"),
            )
            edges = materialize(
                small_star.groupBy("node", "smaller")
                .agg(F.max("moved").alias("moved"))
                .coalesce(num_partitions)
            )
        if not edges.agg(F.max("moved")).first()[0]:
            return edges.select("node", smaller.alias("root"))
