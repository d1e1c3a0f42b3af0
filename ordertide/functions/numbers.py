"""Rounding, exact integer arithmetic and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    call_function,
    coalesce,
    col,
    lit,
    percentile_approx,
    pmod,
    rint,
    size,
    sqrt,
    try_divide,
    var_pop,
)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array's non-null values, or null if there are none."""
    non_null_values = array_compact(values)
    return try_divide(
        aggregate(non_null_values, lit(0.0), lambda acc, x: acc + x),
        size(non_null_values),
    )


def round_forecast(prediction: Column | str) -> Column:
    """Round a prediction to an integer order count, rounding half to even to avoid biasing sums."""
    return rint(prediction).cast("long")


def to_decimal(count: Column | str) -> Column:
    """Cast a 64-bit count to decimal so that the product of two counts is exact and cannot overflow."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(19, 0)")


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded down. The divisor must be positive."""
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded half to even. The divisor must be positive."""
    quotient = floor_divide(dividend, divisor)
    twice_remainder = 2 * pmod(dividend, divisor)
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 != 0)
    )
    return quotient + round_up.cast("long")


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(F.pow(error, 2)))


def constant_baseline_rmse(actual: Column, constant: Column) -> Column:
    """Return an aggregate expression for the RMSE of always predicting ``constant``, which may be an aggregate."""
    return sqrt(var_pop(actual) + F.pow(avg(actual) - constant, 2))


def error_metrics(error: Column) -> list[Column]:
    """Return aggregate expressions for mean error (``bias``), mean absolute error (``mae``) and ``rmse``."""
    return [
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        rmse(error).alias("rmse"),
    ]


def approx_quantiles(
    value_col: str, quantiles: dict[str, float], accuracy: int = 2_000
) -> list[Column]:
    """Return named quantile aggregates from a single sketch, each with a rank error of at most ``1 / accuracy``."""
    sketch = percentile_approx(value_col, list(quantiles.values()), accuracy)
    return [sketch[index].alias(name) for index, name in enumerate(quantiles)]
