"""Versioned Parquet tables with atomic commits, for merge and streaming jobs.

Each change is written to a new data directory. A small numbered manifest then lists the directories that make
up the table, along with the writer's progress, so data and progress are always consistent. A job that fails
before writing the manifest leaves the table unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, expr, lit
from pyspark.sql.types import StructType

from ordertide.folders import HadoopDirectory
from ordertide.session import cached

# An append compacts any partition that is already spread across this many directories.
MAX_FOLDERS_PER_PARTITION = 32
# Version retention: readers have this many further commits to finish before the writer cleans up its old files.
VERSIONS_KEPT = 8
# Default number of buckets for hash-partitioned tables.
DEFAULT_BUCKETS = 32

_UNPARTITIONED_KEY = ""


class Partitioning(NamedTuple):
    """A partition column and its SQL expression, which must yield a non-null, low-cardinality date or integer."""

    name: str
    expression: str


BY_DAY = Partitioning("period_day", "period")
BY_MONTH = Partitioning("period_month", "trunc(period, 'month')")
# Order IDs are sequential and changes affect recent orders, so a batch of changes touches few partitions.
BY_ORDER_BLOCK = Partitioning("order_block", "pmod(shiftright(order_id, 24), 4096)")


def hash_partitioning(column: str, buckets: int) -> Partitioning:
    """Return a partitioning that hashes ``column`` evenly into a fixed number of buckets."""
    return Partitioning("bucket", f"pmod(xxhash64({column}), {buckets})")


def partitioned_writer(
    df: DataFrame, partitioning: Partitioning | None
) -> DataFrameWriter:
    """Return a writer that rebalances by partition to avoid small files while splitting oversized partitions."""
    if partitioning is None:
        return df.write
    column, expression = partitioning
    return (
        df.withColumn(column, expr(expression))
        .hint("rebalance", column)
        .write.partitionBy(column)
    )


class _TableVersion(NamedTuple):
    number: int
    schema: dict | None
    partitioned_by: str | None
    partitions: dict[str, list[str]]
    progress: dict[str, Any]

    def folders(self) -> set[str]:
        return {
            partition_dir.split("/")[0]
            for partition_dirs in self.partitions.values()
            for partition_dir in partition_dirs
        }


class Table:
    """A versioned table at ``path``. With a ``partitioning``, merges rewrite only the affected partitions."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ) -> None:
        self.spark = spark
        self.partitioning = partitioning
        self._partitioned_by = partitioning.expression if partitioning else None
        self._folder = HadoopDirectory(spark, path)
        self._known = _TableVersion(0, None, None, {}, {})
        self.location = self._folder.location

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._current().number > 0

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata stored with the commits, such as the last applied batch."""
        return self._current().progress

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions, as strings."""
        return sorted(self._current().partitions)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that rows in ``df`` belong to."""
        existing_partitions = self.partitions()
        if self.partitioning is None or not existing_partitions:
            return existing_partitions
        incoming_partitions = df.agg(
            collect_set(expr(self.partitioning.expression)).cast("array<string>")
        ).first()[0]
        return sorted(set(incoming_partitions) & set(existing_partitions))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.location}")
        selected_partitions = version.partitions if partitions is None else partitions
        paths = [
            self._folder.path(name)
            for value in selected_partitions
            for name in version.partitions.get(value, [])
        ]
        schema = StructType.fromJson(version.schema)
        if not paths:
            return (
                self.spark.range(1)
                .limit(0)
                .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
            )
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, df: DataFrame, **progress: Any) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df, self._current(), self.partitions(), progress)

    def append(
        self, df: DataFrame, dropping: Collection[str] = (), **progress: Any
    ) -> None:
        """Append ``df`` and drop the partitions listed in ``dropping`` in a single commit."""
        version = self._base_for_change()
        partitions_to_compact = [
            value
            for value, partition_dirs in version.partitions.items()
            if len(partition_dirs) >= MAX_FOLDERS_PER_PARTITION
            and value not in dropping
        ]
        if partitions_to_compact:
            df = df.unionByName(self.read(partitions_to_compact))
        self._commit(df, version, [*dropping, *partitions_to_compact], progress)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **progress: Any,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and ``changes_df``."""
        version = self._base_for_change()
        if not version.partitions:
            self._commit(merge_fn(changes_df), version, [], progress)
            return
        with cached(changes_df):
            affected_partitions = self.partitions_of(changes_df)
            self._commit(
                merge_fn(self.read(affected_partitions).unionByName(changes_df)),
                version,
                affected_partitions,
                progress,
            )

    def unused_folders(self) -> list[str]:
        """List data directories the current version does not reference. Safe to delete while no job is running."""
        referenced_dirs = self._current().folders()
        names = self._folder.names(".")
        return [
            self._folder.path(name)
            for name in names
            if name.startswith("data-") and name not in referenced_dirs
        ]

    def _current(self) -> _TableVersion:
        """Return the latest version. Numbers are contiguous, so exponential search avoids a directory listing."""
        version_number, step = self._known.number, 1
        while step:
            if self._folder.has(_version_file_name(version_number + step)):
                version_number = version_number + step
                step = 2 * step
            else:
                step //= 2
        if version_number != self._known.number:
            self._known = self._load(version_number)
        return self._known

    def _base_for_change(self) -> _TableVersion:
        """Return the latest version, raising on a partitioning mismatch, which would make a change miss existing rows."""
        version = self._current()
        if version.partitions and version.partitioned_by != self._partitioned_by:
            raise ValueError(
                f"{self.location} is partitioned by {version.partitioned_by}, not {self._partitioned_by}"
            )
        return version

    def _load(self, version_number: int) -> _TableVersion:
        return _TableVersion(
            **self._folder.read_record(_version_file_name(version_number))
        )

    def _commit(
        self,
        df: DataFrame,
        base: _TableVersion,
        replaced_partitions: Collection[str],
        progress: Mapping[str, Any],
    ) -> None:
        partitions = {
            value: base.partitions[value]
            for value in base.partitions.keys() - set(replaced_partitions)
        }
        for value, dir_name in self._write(df).items():
            partitions[value] = [*partitions.get(value, []), dir_name]
        progress = {**base.progress, **progress}
        version = _TableVersion(
            base.number + 1,
            df.schema.jsonValue(),
            self._partitioned_by,
            partitions,
            progress,
        )
        self._folder.create_record(
            _version_file_name(version.number), version._asdict()
        )
        self._known = version
        if (expired_version := version.number - VERSIONS_KEPT) > 0:
            for dir_name in (
                self._load(expired_version).folders()
                - self._load(expired_version + 1).folders()
            ):
                self._folder.discard(dir_name)

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new data directory and return the relative path for each partition value."""
        dir_name = self._folder.new_name("data")
        try:
            partitioned_writer(df, self.partitioning).parquet(
                self._folder.path(dir_name)
            )
        except Exception:
            self._folder.discard(dir_name)
            raise
        if self.partitioning is None:
            return {_UNPARTITIONED_KEY: dir_name}
        return {
            entry.partition("=")[2]: f"{dir_name}/{entry}"
            for entry in self._folder.names(dir_name)
        }


def _version_file_name(version_number: int) -> str:
    return f"_versions/{version_number:012d}"
