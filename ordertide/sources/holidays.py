"""Rule-based calendar of Argentina's national holidays, for users without a calendar table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    get,
    lit,
    make_date,
    next_day,
    weekday,
    when,
)

# Holidays under Law 27.399, in force since 2018: (month, day) of the fixed and movable holidays, and
# the day offsets from Easter Sunday to Carnival Monday, Carnival Tuesday and Good Friday.
FIRST_YEAR = 2018
FIXED_HOLIDAYS = (
    (1, 1),
    (3, 24),
    (4, 2),
    (5, 1),
    (5, 25),
    (6, 20),
    (7, 9),
    (12, 8),
    (12, 25),
)
MOVABLE_HOLIDAYS = ((6, 17), (8, 17), (10, 12), (11, 20))
EASTER_OFFSETS = (-48, -47, -2)
# Day shift for movable holidays, indexed by weekday (Monday = 0). Tuesday and Wednesday move to the
# previous Monday, Thursday and Friday to the next. Weekend dates do not move.
SHIFT_DAYS_BY_WEEKDAY = (0, -1, -2, 4, 3, 0, 0)


def argentine_holidays(
    spark: SparkSession, last_year: int, decreed: Sequence[date] = ()
) -> DataFrame:
    """Build the holiday calendar from 2018 through ``last_year``.

    Bridge holidays follow no rule and must be passed in ``decreed``. The calendar includes its coverage range,
    so jobs fail on out-of-range dates instead of treating them as workdays.
    """
    year = col("id").cast("int")
    fixed, movable = (
        [make_date(year, lit(m), lit(d)) for m, d in days]
        for days in (FIXED_HOLIDAYS, MOVABLE_HOLIDAYS)
    )
    holiday_dates = [
        *fixed,
        *(
            date_add(day, get(lit(list(SHIFT_DAYS_BY_WEEKDAY)), weekday(day)))
            for day in movable
        ),
        *(date_add("easter", offset) for offset in EASTER_OFFSETS),
        *map(lit, decreed),
    ]
    years_df = spark.range(FIRST_YEAR, last_year + 1, numPartitions=1).withColumn(
        "easter", easter_sunday(year)
    )
    coverage = {
        "covered_from": lit(date(FIRST_YEAR, 1, 1)),
        "covered_through": lit(date(last_year, 12, 31)),
    }
    return (
        years_df.select(explode(array(*holiday_dates)).alias("holiday_date"))
        .distinct()
        .withColumns(coverage)
    )


def easter_sunday(year: Column) -> Column:
    """Return the Sunday after the paschal full moon, using Gauss's algorithm. Valid for 1900 to 2199."""
    metonic_year = year % 19
    moon_offset = (19 * metonic_year + 24) % 30
    corrected_offset = when(
        (moon_offset == 29) | ((moon_offset == 28) & (metonic_year > 10)),
        moon_offset - 1,
    ).otherwise(moon_offset)
    return next_day(date_add(make_date(year, lit(3), lit(21)), corrected_offset), "SUN")
