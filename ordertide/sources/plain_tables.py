"""Full-overwrite output tables, stored as standard Parquet directories that any reader can open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordertide.folders import HadoopDirectory
from ordertide.sources.tables import Partitioning, partitioned_writer

_SCHEMA_FILE = "_schema.json"


class PlainTable:
    """An unversioned Parquet table at ``path``. Staged and previous copies are stored in sibling directories."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ) -> None:
        self.spark = spark
        self.partitioning = partitioning
        self.location = HadoopDirectory(spark, path).location
        parent, _, self._name = self.location.rpartition("/")
        self._parent = HadoopDirectory(spark, f"{parent}/")

    def exists(self) -> bool:
        """Return whether the table has been published.

        Raises ``FileExistsError`` if the directory holds unrelated files, which must not be overwritten.
        """
        if self._parent.has(f"{self._name}/{_SCHEMA_FILE}"):
            return True
        if self._parent.names(self._name):
            raise FileExistsError(
                f"{self.location} holds files that were not published as a plain table"
            )
        return False

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` to a staging directory and swap it in, so a failed write leaves the existing data intact."""
        self.exists()
        with self._parent.draft() as staging_dir:
            partitioned_writer(rows, self.partitioning).parquet(
                self._parent.path(staging_dir)
            )
            self._parent.create_record(
                f"{staging_dir}/{_SCHEMA_FILE}", rows.schema.jsonValue()
            )
            self._parent.swap_in(staging_dir, self._name)

    def read(self) -> DataFrame:
        """Read the published table with its original schema and column order."""
        schema = StructType.fromJson(
            self._parent.read_record(f"{self._name}/{_SCHEMA_FILE}")
        )
        return (
            self.spark.read.schema(schema).parquet(self.location).select(*schema.names)
        )


def publish(
    rows: DataFrame, path: str, partitioning: Partitioning | None = None
) -> DataFrame:
    """Overwrite the plain table at ``path`` with ``rows`` and return the published data."""
    table = PlainTable(rows.sparkSession, path, partitioning)
    table.replace(rows)
    return table.read()
