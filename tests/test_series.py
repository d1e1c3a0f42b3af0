"""Tests for time series aggregation and features, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ordertide.operators import features, series
from ordertide.operators.features import DAILY, WEEKLY
from ordertide.operators.forecasting import filter_after_run_date
from ordertide.operators.holdout import split_holdout
from ordertide.settings import SUMMARY_STATUS_CODES, ForestSettings
from tests.support import collect_sorted_rows, create_df

day = date.fromisoformat

SUMMARY_ROWS = [
    ("2024-12-23", "Entregado", 10),
    ("2024-12-23", "Cancelado", 2),
    ("2024-12-24", "Entregado", 6),
    ("2024-12-24", "Entregado", 2),
    ("2024-12-24", "Pendiente", 3),
    ("2024-12-25", "Entregado", 4),
    ("2024-12-29", "Entregado", 5),
    ("2024-12-30", "Entregado", 7),
    ("2024-12-30", "Cancelado", 1),
    ("2025-01-14", "Entregado", 9),
    ("2025-02-04", "Pendiente", 4),
]


def make_summary_df(spark, summary_rows):
    rows = [
        (1, period and day(period), status, quantity)
        for period, status, quantity in summary_rows
    ]
    return create_df(
        spark, rows, "store_id long, period date, status string, quantity long"
    )


def test_daily_moving_averages_use_row_windows_and_ignore_nulls(spark):
    features_df = features.build_feature_table(
        series.daily_series(make_summary_df(spark, SUMMARY_ROWS)), [(12, 25)], DAILY
    )
    actual_df = features_df.select(
        "period",
        "total",
        "cancelled",
        "is_holiday",
        F.round("total_ma_7", 4),
        "cancelled_ma_3",
    )
    assert [row[1:] for row in collect_sorted_rows(actual_df)] == [
        (12, 2, False, 12, 2),
        (11, None, False, 11.5, 2),
        (4, None, True, 9, 2),
        (5, None, False, 8, None),
        (8, 1, False, 8, 1),
        (9, None, False, 8.1667, 1),
        (4, None, False, 7.5714, 1),
    ]


def test_null_quantity_counts_as_zero_and_absent_status_is_null(spark):
    summary_rows = [
        ("2025-01-01", "Entregado", None),
        ("2025-01-01", None, 3),
        (None, "Cancelado", 5),
    ]
    assert collect_sorted_rows(
        series.daily_series(make_summary_df(spark, summary_rows), ())
    ) == [(day("2025-01-01"), 3, 0, None)]


def test_weekly_series_fills_gaps_within_each_status_date_range(spark):
    weeks = collect_sorted_rows(
        series.weekly_series(make_summary_df(spark, SUMMARY_ROWS), ())
    )
    assert [week[0] for week in weeks] == [
        day("2024-12-23") + timedelta(weeks=n) for n in range(8)
    ]
    assert [week[1:] for week in weeks] == [
        (12, 10, 2),
        (25, 24, 1),
        *[(0, 0, 0)] * 2,
        (9, 9, 0),
        *[(0, 0, 0)] * 3,
    ]


def test_weekly_series_omits_weeks_outside_all_status_date_ranges(spark):
    weeks = collect_sorted_rows(
        series.weekly_series(
            make_summary_df(spark, [*SUMMARY_ROWS[:-1], ("2025-02-04", "Devuelto", 4)]),
            (),
        )
    )
    assert [f"{week[0]:%m-%d}" for week in weeks] == [
        "12-23",
        "12-30",
        "01-06",
        "01-13",
        "01-20",
        "02-10",
    ]


def test_status_case_variants_count_only_toward_total(spark):
    orders = [
        (29, "ENTREGADO"),
        (29, "ENTREGADO"),
        (29, "CANCELADO"),
        (30, "ENTREGADO"),
        (30, "entregado"),
    ]
    orders += [
        (30, "PENDIENTE"),
        (30, "ENTREGADO "),
        (31, "CANCELADO"),
        (31, None),
        (None, "ENTREGADO"),
    ]
    rows = [
        (day_of_month and datetime(2024, 8, day_of_month, 23, 59), status)
        for day_of_month, status in orders
    ]
    counts_df = series.build_order_series(
        create_df(spark, rows, "ordered_at timestamp_ntz, status string"), ()
    )
    assert [row[1:] for row in collect_sorted_rows(counts_df)] == [
        (3, 2, 1),
        (2, 1, None),
        (1, None, 1),
    ]


def test_require_statuses_raises_for_missing_status(spark):
    summary_rows = [
        ("2025-01-01", "Entregado", None),
        ("2025-01-01", "cancelado", 1),
        (None, "Cancelado", 1),
    ]
    with pytest.raises(ValueError, match='"cancelled"'):
        series.require_statuses(
            make_summary_df(spark, summary_rows), SUMMARY_STATUS_CODES
        )


@pytest.mark.parametrize(
    ("grain", "last", "expected"),
    [
        (DAILY, "2024-08-31", (181, "2024-09-01", "2025-02-28")),
        (DAILY, "2024-02-29", (182, "2024-03-01", "2024-08-29")),
        (WEEKLY, "2001-08-06", (26, "2001-08-13", "2002-02-04")),
    ],
)
def test_forecast_horizon_periods_and_features(spark, grain, last, expected):
    history_df = series.daily_series(
        make_summary_df(spark, [("2001-01-01", "Entregado", 5), (last, "Entregado", 3)])
    )
    horizon_rows = collect_sorted_rows(
        features.build_horizon_features(history_df, [], grain).select(
            "period", "ma_3", "ma_7"
        )
    )
    assert (
        len(horizon_rows),
        str(horizon_rows[0][0]),
        str(horizon_rows[-1][0]),
    ) == expected

    extended_df = features.append_future_periods(
        features.with_moving_averages(
            features.unpivot_metrics(history_df, metrics=["total"])
        ),
        grain,
    )
    assert collect_sorted_rows(
        extended_df.select("period", "ma_3", "ma_7", "label", "is_future")
    ) == [
        (day("2001-01-01"), 5, 5, 5, False),
        (day(last), 4, 4, 3, False),
        *((period, 0, 0, None, True) for period, _, _ in horizon_rows),
    ]


def test_filter_after_run_date_excludes_run_date(spark):
    filtered_df = filter_after_run_date(
        make_summary_df(spark, SUMMARY_ROWS), day("2025-01-14")
    )
    assert collect_sorted_rows(filtered_df.select("period")) == [(day("2025-02-04"),)]


def test_duplicate_holidays_do_not_duplicate_rows(spark):
    holidays_df = create_df(spark, [(day("2024-12-25"),)] * 2, "holiday_date date")
    flags = collect_sorted_rows(
        features.flag_holidays(
            make_summary_df(spark, SUMMARY_ROWS), holidays_df
        ).select("is_holiday")
    )
    assert flags == [(False,)] * (len(SUMMARY_ROWS) - 1) + [(True,)]


def test_holdout_is_20_percent_rounded_up_and_deterministic_per_series(spark):
    store_days_df = spark.range(1, 41).selectExpr(
        "id AS store_id", "explode(sequence(1, id)) AS number"
    )
    store_days_df = store_days_df.selectExpr(
        "store_id", "date_add(DATE '2025-01-01', int(number)) AS period"
    )

    def collect_holdout(df, seed=42):
        split_df = split_holdout(df, settings=ForestSettings(seed=seed))
        return collect_sorted_rows(
            split_df.filter("is_holdout").select(*store_days_df.columns)
        )

    holdout_rows = collect_holdout(store_days_df)
    assert [
        sum(store_id == size for store_id, _ in holdout_rows) for size in range(1, 41)
    ] == [-(-n // 5) for n in range(1, 41)]
    assert collect_holdout(store_days_df.filter("store_id = 35").repartition(3)) == [
        row for row in holdout_rows if row[0] == 35
    ]
    assert collect_holdout(store_days_df, seed=1) != holdout_rows
