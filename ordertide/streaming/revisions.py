"""Incremental aggregates over versioned records: updated orders and re-uploaded workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from ordertide.functions.dates import timestamp_to_date
from ordertide.functions.numbers import coalesce_zero
from ordertide.functions.predicates import is_terminal_status, all_not_null
from ordertide.operators.joins import lookup_join
from ordertide.operators.orders import (
    ORDER_STATE_COLUMNS,
    to_versioned_orders,
    get_latest_changes,
)
from ordertide.session import cached
from ordertide.settings import METRICS, ORDER_STATUS_CODES, STORE_DAY_KEYS
from ordertide.sources.inputs import read_orders
from ordertide.sources.tables import (
    DEFAULT_BUCKETS,
    BY_MONTH,
    BY_ORDER_BLOCK,
    Partitioning,
    Table,
    hash_partitioning,
)
from ordertide.sources.workbooks import (
    get_latest_uploads,
    parse_summary_workbooks,
    get_rejected_rows,
)
from ordertide.streaming.job import BATCH_BYTES, StreamJob, append_once, is_behind


class VersionedSums:
    """Maintains sums of ``measures`` by ``keys``, counting only the highest ``version`` of each ``entity``.

    A ledger records the contribution of every accepted version. A newer version retracts the previous version's
    rows and adds its own, so a batch needs only a lookup in the affected ledger partitions rather than a full
    recompute. The first measure must be a row count; a key is deleted when that count drops to 0.
    """

    def __init__(
        self,
        sums: Table,
        ledger: Table,
        entity: str,
        version: str,
        keys: Sequence[str],
        measures: Sequence[str],
    ) -> None:
        self.sums, self.ledger = sums, ledger
        self.entity = entity
        self.version = version
        self.keys = keys
        self.measures = measures

    def open(self, contributions: DataFrame) -> None:
        """Initialize any missing tables from the existing entities, whose version is null."""
        if not self.ledger.exists():
            self.ledger.replace(contributions)
        if not self.sums.exists():
            self.sums.replace(self._add_up(self.ledger.read()))

    def revise(self, contributions: DataFrame, batch_id: int) -> None:
        """Apply one version per entity. A version that contributes nothing needs a row with a null key."""
        if not is_behind(self.ledger, batch_id):
            return
        with cached(self._outcome(contributions)) as changes:
            if is_behind(self.sums, batch_id):
                sign = when(col("is_offered"), 1).otherwise(-1)
                deltas = changes.withColumns(
                    {name: sign * col(name) for name in self.measures}
                )
                self.sums.merge(
                    self._add_up(deltas), self._add_and_prune, batch=batch_id
                )
            self.ledger.append(
                changes.filter("is_offered").select(*contributions.columns),
                batch=batch_id,
            )

    def _outcome(self, contributions: DataFrame) -> DataFrame:
        """Return the rows of accepted incoming versions (``is_offered``) and of the stored versions they supersede."""
        df = contributions.withColumn("is_offered", lit(True))
        if self.ledger.exists():
            ledger_rows = self.ledger.read(self.ledger.partitions_of(contributions))
            # Pre-aggregate so that an entity with many identical rows does not skew a single task.
            stored_contributions = (
                lookup_join(
                    ledger_rows,
                    contributions.select(self.entity).distinct(),
                    [self.entity],
                    "left_semi",
                )
                .groupBy(self.entity, self.version, *self.keys)
                .agg(
                    lit(False).alias("is_offered"),
                    *(F.sum(name).alias(name) for name in self.measures),
                )
            )
            df = df.unionByName(stored_contributions)
        is_incoming = col("is_offered")
        version = col(self.version)
        entity_window = Window.partitionBy(self.entity)
        incoming_version, stored_version = (
            F.max(when(condition, version)).over(entity_window)
            for condition in (is_incoming, ~is_incoming)
        )
        affects_sums = coalesce(incoming_version > stored_version, lit(True)) & (
            is_incoming | version.eqNullSafe(stored_version)
        )
        return df.withColumn("matters", affects_sums).filter("matters")

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self.measures)
        return df.filter(all_not_null(*self.keys)).groupBy(*self.keys).agg(*sums)

    def _add_and_prune(self, df: DataFrame) -> DataFrame:
        return self._add_up(df).filter(col(self.measures[0]) != 0)


class OrderChangeProcessor(StreamJob):
    """Maintains the daily store series of ``orders`` as a change feed updates and deletes them."""

    SOURCE, COLUMNS = "order_changes", (
        "change_id",
        "order_id",
        "op",
        *ORDER_STATE_COLUMNS,
    )

    def __init__(
        self,
        orders: DataFrame,
        folder: str | None = None,
        partitioning: Partitioning = BY_MONTH,
    ) -> None:
        super().__init__(orders.sparkSession, folder)
        self.orders, self.series = orders, self.table("series", partitioning)
        ledger = self.table("ledger", BY_ORDER_BLOCK)
        self.revised = VersionedSums(
            self.series, ledger, "order_id", "change_id", STORE_DAY_KEYS, METRICS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.revised.open(
            _order_contributions(to_versioned_orders(self.orders)).filter(
                all_not_null(*STORE_DAY_KEYS)
            )
        )
        with cached(_order_contributions(get_latest_changes(batch))) as contributions:
            self.revised.revise(contributions, batch_id)

    def result(self) -> DataFrame:
        return self.series.read().withColumns(
            {name: nullif(name, lit(0)) for name in ORDER_STATUS_CODES.by_metric()}
        )


def _order_contributions(versions: DataFrame) -> DataFrame:
    is_countable = ~col("is_deleted") & is_terminal_status(ORDER_STATUS_CODES)
    return versions.select(
        "order_id",
        "change_id",
        "store_id",
        when(is_countable, timestamp_to_date("ordered_at")).alias("period"),
        lit(1).cast("long").alias("total"),
        *(
            col("status").eqNullSafe(code).cast("long").alias(name)
            for name, code in ORDER_STATUS_CODES.by_metric().items()
        ),
    )


class WorkbookIngestor(StreamJob):
    """Aggregates a stream of workbook uploads. A new version of a file fully replaces the previous one.

    Each batch reads the ledger buckets that its file names hash to, so set ``buckets`` to several times the
    number of files per batch.
    """

    SOURCE, COLUMNS = "summary_workbooks", (
        "workbook_id",
        "store_id",
        "file_name",
        "file_bytes",
    )
    KEYS = (*STORE_DAY_KEYS, "status")
    MEASURES = ("row_count", "quantity")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        partitioning: Partitioning = BY_MONTH,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        self.summary = self.table("summary", partitioning)
        self.quarantine = self.table(
            "quarantine", Partitioning("batch_group", "batch DIV 100")
        )
        ledger = self.table("ledger", hash_partitioning("file_name", buckets))
        self.revised = VersionedSums(
            self.summary, ledger, "file_name", "workbook_id", self.KEYS, self.MEASURES
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(parse_summary_workbooks(get_latest_uploads(batch))) as parsed:
            append_once(
                self.quarantine,
                get_rejected_rows(parsed).withColumn("batch", lit(batch_id)),
                batch_id,
            )
            # Keep title rows and rejected rows with a null status, so that a version with no valid rows is still recorded.
            contributions = (
                parsed.withColumn(
                    "status", when(col("problem").isNull(), col("status"))
                )
                .groupBy("file_name", "workbook_id", *self.KEYS)
                .agg(
                    count("*").alias("row_count"),
                    F.sum(coalesce_zero("quantity")).alias("quantity"),
                )
            )
            self.revised.revise(contributions, batch_id)

    def result(self) -> DataFrame:
        return self.summary.read().select(*self.KEYS, "quantity", "row_count")


def stream_order_changes(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply the change feed to the daily series, retracting each changed order's previous contribution."""
    job = OrderChangeProcessor(read_orders(spark, data, "order_id"), output)
    return job.catch_up(data, batch_bytes)


def stream_workbook_intake(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Stream workbook uploads and update the summary as new versions replace old ones."""
    return WorkbookIngestor(spark, output, buckets=buckets).catch_up(data, batch_bytes)
