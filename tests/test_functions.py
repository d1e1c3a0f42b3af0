from datetime import date, datetime
from fractions import Fraction

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import array, col, lit

from ordertide.functions.dates import (
    CALENDAR_FIELDS,
    seconds_between,
    timestamp_ntz_literal,
    week_ending,
)
from ordertide.functions.numbers import divide_half_even, round_forecast, to_decimal
from ordertide.functions.parsing import parse_period, whole_number
from ordertide.sources.holidays import argentine_holidays, easter_sunday
from tests.support import create_df


def evaluate_expression(spark, expression, values, data_type):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def test_week_ending_returns_monday_on_or_after_date(spark):
    days = [date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 7)]
    assert evaluate_expression(spark, week_ending, days, "date") == [
        date(2024, 1, 1),
        date(2024, 1, 8),
        date(2024, 1, 8),
    ]


def test_calendar_fields_use_calendar_year_and_iso_week(spark):
    def build_calendar_array(day):
        return array(*(field(day) for field in CALENDAR_FIELDS.values()))

    days = [date(2021, 1, 3), date(2024, 12, 30), date(2024, 12, 27)]
    expected = [
        [6, 1, 3, 1, 2021, 53],
        [0, 0, 30, 12, 2024, 1],
        [4, 0, 27, 12, 2024, 52],
    ]
    assert evaluate_expression(spark, build_calendar_array, days, "date") == expected


def test_forecasts_are_rounded_half_to_even(spark):
    assert evaluate_expression(
        spark, round_forecast, [0.5, 1.5, 2.5, 2.51, -1.5], "double"
    ) == [0, 2, 2, 3, -2]


def test_divide_half_even_is_exact_beyond_64_bits(spark):
    values = [-7, -5, -1, 0, 1, 3, 5, 2**62 + 1, 2**62 + 3]
    factor = 2**61 + 1
    divisor = 2**62 + 2
    quotient = divide_half_even(
        to_decimal("value") * to_decimal(lit(factor)), lit(divisor)
    )
    quotients = evaluate_expression(spark, lambda _: quotient, values, "long")
    assert quotients == [round(Fraction(value * factor, divisor)) for value in values]


def test_seconds_between_rounds_down_and_ignores_daylight_saving(spark):
    start = timestamp_ntz_literal(datetime(2024, 9, 7, 23))
    ends = [
        datetime(2024, 9, 8, 2),
        datetime(2024, 9, 7, 22, 59, 59, 999_999),
        datetime(2024, 9, 7, 23, 0, 0, 999_999),
    ]
    assert evaluate_expression(
        spark, lambda end: seconds_between(start, end), ends, "timestamp_ntz"
    ) == [10_800, -1, 0]


def test_parse_period_accepts_only_supported_formats(spark):
    valid = ["2024-02-29", "2024-02-29 23:59:59", "29/02/2024"]
    invalid = [
        "2023-02-29",
        "02/29/2024",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29T10:00:00",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate_expression(spark, parse_period, valid + invalid, "string") == [
        date(2024, 2, 29)
    ] * 3 + [None] * len(invalid)


def test_whole_number_parses_integer_decimal_and_scientific_notation(spark):
    texts = ["3", "3.0", "3E2", "-2", "9007199254740993", "2.5", "1E30", "NaN", "x"]
    assert evaluate_expression(spark, whole_number, texts, "string") == [
        3,
        3,
        300,
        -2,
        9007199254740993,
        None,
        None,
        None,
        None,
    ]


def test_easter_sunday_matches_dateutil(spark):
    years = range(1900, 2100)
    assert evaluate_expression(spark, easter_sunday, years, "int") == [
        easter(year) for year in years
    ]


@pytest.mark.parametrize(
    ("date_format", "good", "bad"),
    [
        (
            "dd/MM/yyyy",
            "03/02/2024",
            ["3/2/2024", "30/02/2024", "03/02/2024 x", "2024-02-03", None],
        ),
        ("M.d.yy H:mm", "2.3.24 9:05", ["2x3x24 9:05", "2.3.24 24:00"]),
        ("d 'de' MMMM 'de' yyyy", "3 de Febrero de 2024", ["3 de ayer de 2024"]),
    ],
)
def test_explicit_date_format_is_parsed_strictly(spark, date_format, good, bad):
    parsed_dates = evaluate_expression(
        spark, lambda text: parse_period(text, date_format), [good, *bad], "string"
    )
    assert parsed_dates == [date(2024, 2, 3)] + [None] * len(bad)


@pytest.mark.parametrize("date_format", ["dd/MM", "DD/MM/YYYY"])
def test_incomplete_or_unknown_date_format_raises(spark, date_format):
    with pytest.raises(ValueError, match="date format"):
        parse_period(col("text"), date_format)


def test_argentine_holidays_include_rule_based_and_decreed_dates(spark):
    holidays_df = argentine_holidays(spark, 2025, decreed=[date(2025, 5, 2)]).filter(
        "year(holiday_date) = 2025"
    )
    assert " ".join(sorted(f"{row[0]:%m-%d}" for row in holidays_df.collect())) == (
        "01-01 03-03 03-04 03-24 04-02 04-18 05-01 05-02 05-25 06-16 06-20 07-09 08-17 10-12 11-24 12-08 12-25"
    )
