"""Tests for plain and versioned tables, and the incremental batch jobs built on them."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from ordertide.folders import HadoopDirectory
from ordertide.operators.orders import to_versioned_orders, drop_tombstones
from ordertide.plans import ingestion
from ordertide.sources import tables
from ordertide.sources.inputs import SCHEMAS, read_loaded_orders, read_table
from ordertide.sources.plain_tables import publish
from ordertide.sources.tables import BY_MONTH, Partitioning, Table
from tests.support import (
    query_pandas,
    collect_sorted_rows,
    create_df,
    with_task_failures,
    write_table,
)

BY_PARITY = Partitioning("parity", "id % 2")
JANUARY = datetime(2025, 1, 5, 12)
MARCH = datetime(2025, 3, 5, 12)
# (insert number, store, total) rows for a run whose first insert was retried.
RETRIED_RUN = ((1, 1, 7), (2, 1, 9), (3, 2, 3))


def ids(table):
    return [row[0] for row in collect_sorted_rows(table.read())]


def test_failed_write_leaves_rows_and_progress_unchanged(spark, folder):
    Table(spark, folder).replace(spark.range(2), step=1)
    with pytest.raises(Exception, match="lost"):
        Table(spark, folder).replace(
            spark.range(9).where("id < 8 OR raise_error('lost') IS NULL"), step=2
        )
    table = Table(spark, folder)
    assert (ids(table), table.progress(), table.unused_folders()) == (
        [0, 1],
        {"step": 1},
        [],
    )


def test_publish_preserves_table_on_failure_and_never_overwrites_unmanaged_files(
    spark, tmp_path
):
    publish(spark.range(2), str(tmp_path / "table"))
    with pytest.raises(Exception, match="lost"):
        publish(
            spark.range(9).where("id < 8 OR raise_error('lost') IS NULL"),
            str(tmp_path / "table"),
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "table"))) == [
        (0,),
        (1,),
    ]
    with pytest.raises(FileExistsError, match="not published"):
        publish(spark.range(2), str(tmp_path))


def test_task_retries_do_not_duplicate_rows(spark, folder):
    table = Table(spark, folder)
    table.append(with_task_failures(spark.range(50)))
    assert ids(table) == list(range(50))


def test_merge_rewrites_only_affected_partitions(spark, folder):
    table = Table(spark, folder, BY_PARITY)
    table.replace(spark.range(4))
    even_files = table.read(["0"]).inputFiles()
    table.merge(spark.range(3, 6, 2), lambda df: df.distinct())
    assert ids(table) == [0, 1, 2, 3, 5]
    assert table.read(["0"]).inputFiles() == even_files

    table.merge(spark.range(1, 2), lambda df: df.limit(0))
    assert (ids(table), table.partitions()) == ([0, 2], ["0"])
    table.append(spark.range(0), dropping=["0"])
    assert ids(table) == []


def test_append_rejects_mismatched_partitioning(spark, folder):
    Table(spark, folder, BY_PARITY).replace(spark.range(4))
    with pytest.raises(ValueError, match="partitioned by id % 2"):
        Table(spark, folder, Partitioning("third", "id % 3")).append(spark.range(1))


def test_appends_are_compacted_and_writer_deletes_only_its_own_stale_files(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 2)
    monkeypatch.setattr(tables, "VERSIONS_KEPT", 1)
    Table(spark, folder).replace(spark.range(1))
    (previous_run_dir,) = Path(folder).glob("data-*")
    table = Table(spark, folder)
    for row_id in range(1, 5):
        table.append(spark.range(row_id, row_id + 1))
    assert ids(table) == [0, 1, 2, 3, 4]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 1
    assert table.unused_folders() == [f"file:{previous_run_dir}"]


def test_merge_fails_on_concurrent_commit(spark, folder):
    table = Table(spark, folder)
    table.replace(spark.range(1))

    def commit_concurrently(df):
        Table(spark, folder).replace(spark.range(7, 8))
        return df

    with pytest.raises(FileExistsError):
        table.merge(spark.range(1, 2), commit_concurrently)
    assert ids(table) == [7]


def test_discard_preserves_preexisting_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("keep")
    HadoopDirectory(spark, str(tmp_path)).discard("theirs")
    assert (tmp_path / "theirs").read_text() == "keep"


def test_missing_table_or_column_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        Table(spark, folder).read()
    spark.range(1).selectExpr("id AS order_id", "id AS store_id").write.parquet(
        f"{folder}/order_facts.parquet"
    )
    assert read_table(spark, folder, "order_facts", "store_id").count() == 1
    with pytest.raises(ValueError, match='"ordered_at"'):
        ingestion.land_order_facts(spark, folder)


def test_landed_and_quarantined_counts_reconcile_with_source(spark, data, folder):
    landed_df = ingestion.land_order_facts(spark, data, folder)
    reason_counts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{folder}/quarantine").groupBy("reason").count()
        )
    )
    assert set(reason_counts) == {
        "missing_store_id",
        "missing_ordered_at",
        "missing_status",
    }
    assert landed_df.agg(F.sum("copies")).first()[0] + sum(
        reason_counts.values()
    ) == len(query_pandas(data, "SELECT 1 FROM order_facts"))
    february_df = spark.read.parquet(f"{folder}/orders/order_month=2024-02-01")
    assert collect_sorted_rows(
        february_df.agg(F.min("order_date"), F.max("order_date"))
    ) == [(date(2024, 2, 1), date(2024, 2, 29))]


def test_refresh_counts_each_order_exactly_once(spark, folder):
    orders = [
        (1, 1, None, JANUARY, "ENTREGADO", JANUARY),
        (2, 1, None, JANUARY, "CANCELADO", MARCH),
    ]
    for num_loaded, expected in (
        (0, []),
        (1, [(1, 1, None)]),
        (2, [(2, 1, 1)]),
        (2, [(2, 1, 1)]),
    ):
        table = Table(spark, folder, BY_MONTH)
        ingestion.refresh_series(
            table, create_df(spark, orders[:num_loaded], SCHEMAS["order_facts"])
        )
        assert (
            collect_sorted_rows(table.read().select("total", "delivered", "cancelled"))
            == expected
        )


def test_refresh_scans_orders_once_and_prunes_earlier_load_partitions(
    spark, tmp_path, folder
):
    def write_load_partition(loaded_at):
        path = (
            tmp_path
            / "order_facts.parquet"
            / f"loaded_on={loaded_at.date()}"
            / "part.parquet"
        )
        write_table(
            path, "order_facts", [(1, 1, None, JANUARY, "ENTREGADO", loaded_at)]
        )
        return path

    table = Table(spark, folder, BY_MONTH)
    rows_scanned = spark.sparkContext.accumulator(0)
    oldest_file = write_load_partition(JANUARY)
    write_load_partition(MARCH)
    counting_udf = udf(
        lambda status: rows_scanned.add(1) or status
    ).asNondeterministic()
    ingestion.refresh_series(
        table,
        read_loaded_orders(spark, str(tmp_path)).withColumn(
            "status", counting_udf("status")
        ),
    )
    assert rows_scanned.value == 2

    write_load_partition(datetime(2025, 4, 1))
    orders_df = read_loaded_orders(spark, str(tmp_path))
    # Corrupt the file so that the refresh fails unless its partition is pruned.
    oldest_file.write_bytes(b"not parquet")
    ingestion.refresh_series(table, orders_df)
    assert collect_sorted_rows(table.read().select("total")) == [(3,)]


def make_daily_run_archive(spark, *run_numbers):
    """Build a forecast archive with one row per run, using the run number as its insert number, store ID and day in March."""
    rows = [
        (
            run_number,
            run_number,
            date(2025, 4, 1),
            1,
            1,
            0,
            MARCH.replace(day=run_number),
        )
        for run_number in run_numbers
    ]
    return create_df(spark, rows, SCHEMAS["forecast_archive"]).withColumnRenamed(
        "forecast_date", "period"
    )
