"""Tests for streaming restarts, batch replays and late data. Final tables are checked with the reference definitions."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ordertide.sources.inputs import SCHEMAS
from ordertide.sources.tables import BY_DAY, Table
from ordertide.streaming import closed_days
from ordertide.streaming.closed_days import ClosedDayCounter
from ordertide.streaming.overruns import ForecastOverrunDetector
from ordertide.streaming.revisions import OrderChangeProcessor, WorkbookIngestor
from ordertide.streaming.series import (
    DailySeries,
    stream_daily_series,
    stream_moving_averages,
)
from tests.odd_rows import HEADERS
from tests.support import collect_sorted_rows, create_df, write_table
from tests.workbook_files import make_workbook

BASE_DATE = date(2025, 3, 1)


def timestamp_at(days, hours=0):
    return datetime(2025, 3, 1) + timedelta(days, hours=hours)


def orders(spark, *rows):
    """Build a DataFrame of delivered orders for store 1 from (order_id, ordered_at, loaded_at) tuples."""
    fact_rows = [
        (order_id, 1, None, ordered_at, "ENTREGADO", loaded_at)
        for order_id, ordered_at, loaded_at in rows
    ]
    return create_df(spark, fact_rows, SCHEMAS["order_facts"])


def split_orders_into_files(data_dir, output_dir, num_files):
    """Create a data directory based on ``data_dir``, with its orders split into ``num_files`` files in arrival order."""
    table = pq.read_table(f"{data_dir}/order_facts.parquet").sort_by("loaded_at")
    (output_dir / "order_facts.parquet").mkdir(parents=True)
    for index in range(num_files):
        path = output_dir / "order_facts.parquet" / f"{index}.parquet"
        pq.write_table(
            table[
                len(table) * index // num_files : len(table) * (index + 1) // num_files
            ],
            path,
        )
        os.utime(path, (1e9, 1e9 + index * 1e7))
    for name in ("forecast_archive.parquet", "holiday_calendar.parquet"):
        (output_dir / name).symlink_to(Path(data_dir, name))
    return str(output_dir)


def corrupt_partition(table, partition):
    """Overwrite a partition's files with invalid data so that reading them fails."""
    for path in Path(table.location.removeprefix("file:")).glob(
        f"*/*={partition}/*.parquet"
    ):
        path.write_bytes(b"not parquet")


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def apply_with_stops(monkeypatch):
    """Return a function that applies a batch, failing after every commit and retrying with a new job instance."""
    original_commit = Table._commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise SimulatedFailure

    def apply_with_retries(job_factory, batch_df, batch_id):
        for _ in range(6):
            try:
                return job_factory().apply(batch_df, batch_id)
            except SimulatedFailure:
                continue
        pytest.fail("the job keeps committing the same batch")

    monkeypatch.setattr(Table, "_commit", commit_and_fail)
    return apply_with_retries


def test_running_query_processes_new_files(spark, folder, tmp_path):
    source_dir = str(tmp_path / "inbox")
    job = DailySeries(spark, folder, BY_DAY)
    orders(spark, (1, timestamp_at(0), timestamp_at(0))).write.parquet(source_dir)
    query = job.start(
        spark.readStream.schema(SCHEMAS["order_facts"]).parquet(source_dir),
        processingTime="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [
            (1, BASE_DATE, 1, 1, None, timestamp_at(0))
        ]
        orders(spark, (2, timestamp_at(0), timestamp_at(400))).write.parquet(
            source_dir, mode="append"
        )
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [
            (1, BASE_DATE, 2, 2, None, timestamp_at(400))
        ]
    finally:
        query.stop()


def test_rerun_processes_new_files_once_and_rebuilds_when_file_is_overwritten(
    spark, folder, tmp_path
):
    for file_stem, row_count, expected_total in (("a", 2, 2), ("b", 3, 5), ("a", 1, 4)):
        rows = [(1, 1, None, timestamp_at(0), "ENTREGADO", timestamp_at(0))] * row_count
        write_table(
            tmp_path / "order_facts.parquet" / f"{file_stem}.parquet",
            "order_facts",
            rows,
        )
        assert collect_sorted_rows(
            stream_daily_series(spark, str(tmp_path), folder).select("total")
        ) == [(expected_total,)]
        assert any(Path(folder).glob("_replaced/series-*")) == (expected_total == 4)
    files_before = set(Path(folder).rglob("*"))
    stream_daily_series(spark, str(tmp_path), folder)
    assert set(Path(folder).rglob("*")) == files_before


def test_supports_source_partitioned_by_required_column(spark, folder, tmp_path):
    orders_df = orders(spark, (1, timestamp_at(0), timestamp_at(0)))
    orders_df.write.partitionBy("store_id").parquet(
        str(tmp_path / "order_facts.parquet")
    )
    assert collect_sorted_rows(stream_daily_series(spark, str(tmp_path), folder)) == [
        (1, BASE_DATE, 1, 1, None, timestamp_at(0))
    ]


def test_empty_source_produces_empty_table(spark, folder, tmp_path):
    write_table(tmp_path / "order_facts.parquet", "order_facts", [])
    assert ClosedDayCounter(spark, folder).catch_up(str(tmp_path)).collect() == []


def test_summary_batch_rewrites_only_affected_store_bucket(spark, folder, tmp_path):
    def ingest_and_list_files(file_name, store_ids):
        rows = [
            (store_id, BASE_DATE, "Entregado", 1, timestamp_at(0))
            for store_id in store_ids
        ]
        write_table(
            tmp_path / "status_summary.parquet" / file_name, "status_summary", rows
        )
        return set(
            stream_moving_averages(
                spark, str(tmp_path), folder, buckets=1000
            ).inputFiles()
        )

    files_before = ingest_and_list_files("a.parquet", range(12))
    files_after = ingest_and_list_files("b.parquet", [3])
    assert (len(files_before), len(files_after - files_before)) == (12, 1)


def test_new_upload_reads_only_matching_ledger_bucket(spark, folder):
    def make_uploads_df(*files):
        rows = [
            (
                n,
                1,
                name,
                timestamp_at(0),
                make_workbook([HEADERS, [str(BASE_DATE), "Entregado", n]]),
            )
            for n, name in files
        ]
        return create_df(spark, rows, SCHEMAS["summary_workbooks"])

    job = WorkbookIngestor(spark, folder, buckets=1000)
    job.apply(make_uploads_df((1, "a.xlsx"), (20, "b.xlsx")), 0)
    corrupt_partition(
        job.revised.ledger,
        *job.revised.ledger.partitions_of(make_uploads_df((1, "a.xlsx"))),
    )
    job.apply(make_uploads_df((300, "b.xlsx")), 1)
    assert collect_sorted_rows(job.result()) == [(1, BASE_DATE, "Entregado", 301, 2)]


def test_closed_day_is_emitted_exactly_once(spark, folder, apply_with_stops):
    batches = [
        (
            [
                (1, timestamp_at(0), timestamp_at(0)),
                (1, timestamp_at(0), timestamp_at(3, 23)),
            ],
            [],
            [],
        ),
        (
            [
                (2, timestamp_at(0), timestamp_at(3, 23)),
                (3, timestamp_at(0), timestamp_at(4)),
                (4, timestamp_at(1), timestamp_at(4)),
            ],
            [(1, BASE_DATE, 3, 2)],
            [3],
        ),
        ([(5, timestamp_at(0), timestamp_at(1))], [(1, BASE_DATE, 3, 2)], [3, 5]),
    ]
    for batch_id, (rows, expected_closed_days, expected_late_ids) in enumerate(batches):
        apply_with_stops(
            lambda: ClosedDayCounter(spark, folder), orders(spark, *rows), batch_id
        )
        job = ClosedDayCounter(spark, folder)
        assert collect_sorted_rows(job.result()) == expected_closed_days
        assert [
            row[0] for row in collect_sorted_rows(job.late.read())
        ] == expected_late_ids
    assert job.waiting.partitions() == ["2025-03-02"]


def test_distinct_count_parallelism_scales_with_order_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(closed_days, "ORDERS_PER_TASK", 10)
    orders_df = spark.range(1500).selectExpr(
        "id % 2 AS store_id",
        f"DATE '{BASE_DATE}' AS period",
        "nullif(id % 100, 0) order_id",
    )
    counts_df = closed_days.count_daily_orders(orders_df, 1500)
    counts_df.explain()
    first_stage_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert (
        ", 150), REPARTITION_BY_NUM" in first_stage_plan
        and "Aggregate" not in first_stage_plan
    )
    assert collect_sorted_rows(counts_df) == [
        (0, BASE_DATE, 750, 49),
        (1, BASE_DATE, 750, 50),
    ]


def test_order_change_retracts_previous_counts(spark, folder, apply_with_stops):
    snapshot_df = orders(
        spark,
        (1, timestamp_at(0), timestamp_at(0)),
        (1, timestamp_at(0), timestamp_at(0)),
    )
    updated_row = (2, date(2025, 4, 10), 1, None, 1)
    batches = [
        (
            (20, 1, "U", 2, timestamp_at(40), "CANCELADO", timestamp_at(0)),
            [updated_row],
        ),
        ((10, 1, "D", None, None, None, timestamp_at(0)), [updated_row]),
        ((30, 1, "D", None, None, None, timestamp_at(0)), []),
    ]
    for batch_id, (change, expected_series) in enumerate(batches):
        batch_df = create_df(spark, [change], SCHEMAS["order_changes"])
        apply_with_stops(
            lambda: OrderChangeProcessor(snapshot_df, folder), batch_df, batch_id
        )
        assert (
            collect_sorted_rows(OrderChangeProcessor(snapshot_df, folder).result())
            == expected_series
        )


def test_late_orders_trigger_alert_and_backdate_its_timestamp(
    spark, folder, apply_with_stops
):
    forecasts_df = create_df(
        spark, [(1, BASE_DATE, -1)], "store_id long, period date, total_forecast long"
    )
    batches = [
        ([20, 21], []),
        ([22], [(1, BASE_DATE, -1, 3, 3, timestamp_at(0, 22))]),
        ([9], [(1, BASE_DATE, -1, 3, 4, timestamp_at(0, 21))]),
    ]
    for batch_id, (hours, expected_alerts) in enumerate(batches):
        batch_df = orders(
            spark,
            *(
                (hour, timestamp_at(0, hour), timestamp_at(batch_id + 1))
                for hour in hours
            ),
        )
        apply_with_stops(
            lambda: ForecastOverrunDetector(forecasts_df, folder), batch_df, batch_id
        )
        assert (
            collect_sorted_rows(Table(spark, f"{folder}/alerts").read())
            == expected_alerts
        )


def test_order_times_are_stored_only_for_forecast_days_and_read_only_for_alerts(
    spark, folder
):
    forecast_rows = [(1, timestamp_at(days).date(), 0) for days in (0, 31)]
    job = ForecastOverrunDetector(
        create_df(
            spark, forecast_rows, "store_id long, period date, total_forecast long"
        ),
        folder,
    )
    job.apply(
        orders(
            spark,
            *(
                (days, timestamp_at(days), timestamp_at(days))
                for days in (0, 1, 31, 31)
            ),
        ),
        0,
    )
    assert job.order_times.read().count() == 3
    corrupt_partition(job.order_times, BASE_DATE)
    job.apply(
        orders(
            spark,
            (7, timestamp_at(0), timestamp_at(32)),
            (8, timestamp_at(31, 5), timestamp_at(32)),
        ),
        1,
    )
    assert collect_sorted_rows(job.result()) == [
        (1, date(2025, 4, 1), 0, 3, 3, timestamp_at(31, 5))
    ]
