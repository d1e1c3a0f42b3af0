"""SparkSession setup and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ordertide.folders import escape_glob_path

T = TypeVar("T")

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with this package's default config. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("ordertide").config(
        map={**_STARTUP_CONF, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, which the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ordertide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for results that have no explicit output path."""
    return f"{get_shared_dir(spark).rstrip('/')}/ordertide/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    Compared with ``materialize``, this uses far less disk for many narrow rows and allows column pruning.
    """
    path = path or new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob_path(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` ahead of work that is compute-heavy relative to the data size.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce such data into too few tasks.
    Downstream windows and aggregations reuse this partitioning, so it replaces their shuffle.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing, with a minimum of one per core."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured = int(
        initial
        or spark.conf.get(
            "spark.sql.shuffle.partitions", "1" if _is_local(spark) else "200"
        )
    )
    return max(configured, spark.sparkContext.defaultParallelism)


def heap_per_task_mb(spark: SparkSession) -> int:
    """Estimate the executor heap available to each running task, in MB."""
    sc = spark.sparkContext
    if _is_local(spark):
        return (
            spark._jvm.Runtime.getRuntime().maxMemory()
            // 2**20
            // sc.defaultParallelism
        )
    heap_mb = sc._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g")
    return heap_mb // int(spark.conf.get("spark.executor.cores", "8"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
