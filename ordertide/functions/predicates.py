"""Row predicates for filtering orders and order counts."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lower, when

from ordertide.settings import StatusCodes


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def is_terminal_status(codes: StatusCodes) -> Column:
    """Return true where ``status`` is delivered or cancelled, ignoring case. Whitespace is not trimmed."""
    terminal_codes = list(codes.by_metric().values())
    # Nearly all rows match exactly, so check that first to short-circuit the lowercase conversion.
    return col("status").isin(terminal_codes) | lower("status").isin(
        [code.lower() for code in terminal_codes]
    )


def first_matching_condition(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))
