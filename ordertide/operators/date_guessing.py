"""Date format inference for summary data with no declared format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    when,
    year,
)

from ordertide.functions.parsing import QUOTED_FIELD, date_from_parts, matches, unquote
from ordertide.functions.predicates import first_matching_condition
from ordertide.operators.joins import lookup_join
from ordertide.session import materialize

# Earlier years are treated as typos. Accepting one would stretch a weekly series over centuries.
EARLIEST_YEAR = 1900

_FIRST_FIELD = rf"\A\s*+({QUOTED_FIELD}|[^,;\t]*+)"
_PADDING = r"\A[\s\u00A0]++|[\s\u00A0]++\z"
_TIME_SUFFIX = r"(?:\s++|t)(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?\s*+(?:[ap]m|z|[+-]\d\d:?\d\d)?\z"
_SEPARATOR = r"\s++del?\s++|[-/.,\s]++"


def infer_dates(lines: DataFrame, day_first: bool = False) -> DataFrame:
    """Apply ``infer_periods`` to the first field of each delimited line."""
    fields_df = lines.select(
        "line_id",
        "store_id",
        regexp_extract("raw_line", _FIRST_FIELD, 1).alias("date_text"),
    )
    return infer_periods(
        fields_df.withColumn("date_text", unquote(col("date_text"))), day_first
    )


def infer_periods(df: DataFrame, day_first: bool = False) -> DataFrame:
    """Parse ``date_text`` into ``period``, and add the inferred ``layout`` and the ``evidence`` for it.

    Supports the common year, month and day orders and separators, month names and a trailing time.
    Most strings are unambiguous (evidence ``text``). An ambiguous one such as 03/04/2025 is resolved by majority
    vote of the other dates with the same ``store_id`` (``sender``), falling back to a vote across all stores
    (``network``) and then to ``day_first`` (``default``). Invalid dates or times produce nulls.
    """
    trimmed_text = regexp_replace(lower("date_text"), _PADDING, "")
    normalized_df = df.withColumn(
        "day_text", regexp_replace(trimmed_text, _TIME_SUFFIX, "")
    )
    # Date strings have low cardinality, so parse each distinct string once instead of once per row.
    text_counts_df = materialize(normalized_df.groupBy("store_id", "day_text").count())
    candidates_df = materialize(
        _parse_candidate_dates(text_counts_df.select("day_text").distinct())
    )

    dmy_date = col("day_first")
    mdy_date = col("month_first")
    vote = when(
        col("is_numeric"),
        dmy_date.isNotNull().cast("int") - mdy_date.isNotNull().cast("int"),
    )
    parsed_counts_df = lookup_join(text_counts_df, candidates_df, ["day_text"])
    votes_df = materialize(
        parsed_counts_df.groupBy("store_id").agg(
            F.sum(vote * col("count")).alias("sender_vote")
        )
    )
    store_vote = col("sender_vote")
    global_vote = lit(votes_df.agg(F.sum("sender_vote")).first()[0] or 0)
    is_unambiguous = ~coalesce(dmy_date != mdy_date, lit(False))
    prefers_day_first = (
        when(store_vote != 0, store_vote > 0)
        .when(global_vote != 0, global_vote > 0)
        .otherwise(day_first)
    )
    layout = first_matching_condition(
        year_first=col("year_first").isNotNull(),
        day_first=dmy_date.isNotNull() & (mdy_date.isNull() | prefers_day_first),
        month_first=mdy_date.isNotNull(),
    )
    evidence = first_matching_condition(
        text=is_unambiguous,
        sender=store_vote != 0,
        network=global_vote != 0,
        default=lit(True),
    )
    period = when(col("layout") == "day_first", dmy_date).otherwise(
        coalesce("year_first", mdy_date)
    )
    return (
        lookup_join(
            lookup_join(normalized_df, candidates_df, ["day_text"], "left"),
            votes_df,
            ["store_id"],
            "left",
        )
        .withColumn("layout", layout)
        .select(
            *df.columns,
            period.alias("period"),
            "layout",
            when(col("layout").isNotNull(), evidence).alias("evidence"),
        )
    )


def _parse_candidate_dates(df: DataFrame) -> DataFrame:
    """Parse ``day_text`` under each layout, keeping the strings that are a valid date in at least one."""
    parts = split(
        regexp_replace("day_text", r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"), _SEPARATOR
    )
    first, second, third = (get("parts", position) for position in range(3))
    candidates = struct(
        matches(concat(first, second), r"\d++").alias("is_numeric"),
        when(length(first) == 4, date_from_parts(first, second, third)).alias(
            "year_first"
        ),
        date_from_parts(third, second, first).alias("day_first"),
        date_from_parts(third, first, second).alias("month_first"),
    )
    return (
        df.withColumn("parts", parts)
        .filter(size("parts") == 3)
        .select("day_text", inline(array(candidates)))
        .filter(
            year(coalesce("year_first", "day_first", "month_first")) >= EARLIEST_YEAR
        )
    )
