"""Strict parsers for text fields. Invalid input yields null so that callers can quarantine the rows."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    date_add,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    rint,
    when,
)

# Spreadsheet serial dates count days from this epoch, through the end of the year 9999.
SERIAL_DATE_EPOCH = date(1899, 12, 30)
MAX_SERIAL_DATE = (date.max - SERIAL_DATE_EPOCH).days

# A quoted field with inner quotes escaped by doubling. Possessive quantifiers avoid backtracking on long input.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'

_CSV_FIELD = rf'({QUOTED_FIELD}|(?!")[^,]*+)'
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# English and Spanish month abbreviations, starting with January.
MONTH_NAMES = (
    (
        "jan",
        "feb",
        "mar",
        "apr",
        "may",
        "jun",
        "jul",
        "aug",
        "sep",
        "oct",
        "nov",
        "dec",
    ),
    (
        "ene",
        "feb",
        "mar",
        "abr",
        "may",
        "jun",
        "jul",
        "ago",
        "sep",
        "oct",
        "nov",
        "dic",
    ),
)
# Two-digit years at or above this value map to the 1900s, as in POSIX.
CENTURY_PIVOT = 69

# Supported date format fields and the regex that each one matches.
_FORMAT_FIELDS = {
    "yyyy": r"\d{4}",
    "yy": r"\d\d",
    "MMMM": r"[A-Za-z]{3,}",
    "MMM": r"[A-Za-z]{3}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
    "HH": r"[01]\d|2[0-3]",
    "H": r"[01]?\d|2[0-3]",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}


def matches(text: Column, pattern: str) -> Column:
    """Return true where the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if the result is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def build_csv_record_pattern(width: int) -> str:
    """Build a regex for a CSV record with exactly ``width`` fields, with one capture group per field."""
    return rf"\A{','.join([_CSV_FIELD] * width)}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return when(matches(text, _ISO_DATE), text.try_cast("date"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a valid date from string parts. Accepts two-digit years and month names."""
    month_prefix = lower(month.substr(1, 3))
    month_from_name = greatest(
        *(array_position(lit(list(names)), month_prefix) for names in MONTH_NAMES)
    )
    century = (
        when(length(year) != 2, "")
        .when(year >= str(CENTURY_PIVOT), "19")
        .otherwise("20")
    )
    month_number = when(month_from_name > 0, month_from_name.cast("string")).otherwise(
        month
    )
    text = concat_ws("-", concat(century, year), month_number, day)
    return nullif(
        regexp_extract(text, r"\A(?!0000)\d{4}-\d\d?-\d\d?\z", 0), lit("")
    ).try_cast("date")


def parse_period(text: Column, date_format: str | None = None) -> Column:
    """Parse a valid date in ``date_format``, or by default in yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or dd/MM/yyyy.

    Formats use Spark's pattern letters, as in ``d MMM yy`` or ``yyyy-MM-dd'T'HH:mm``. Spark's built-in parser is
    avoided because session settings determine whether it rejects invalid input, parses it leniently or fails the job.
    """
    if date_format is not None:
        return _parse_formatted_date(text, date_format)
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return (
        when(matches(text, rf"{_ISO_DATE}(?: {_TIME_OF_DAY})?"), text.substr(1, 10))
        .when(matches(text, r"\d\d/\d\d/(?!0000)\d{4}"), iso_text)
        .try_cast("date")
    )


def parse_serial_date(number: Column, epoch: Column) -> Column:
    """Convert a spreadsheet serial number to a date, dropping the fractional time of day."""
    serial = number.try_cast("double")
    return when(
        (serial >= 0) & (serial < MAX_SERIAL_DATE + 1),
        date_add(epoch, serial.try_cast("int")),
    )


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer."""
    return when(matches(text, r"-?\d++"), text.try_cast("long"))


def whole_number(number: Column) -> Column:
    """Parse an integral value in any notation, such as 3, 3.0 or 3E2, as a 64-bit integer."""
    as_double = number.try_cast("double")
    return when(
        as_double == rint(as_double), number.try_cast("decimal(38, 0)").try_cast("long")
    )


def _parse_formatted_date(text: Column, date_format: str) -> Column:
    pattern, letters = "", []
    for token in (
        match[0] for match in re.finditer(r"([A-Za-z])\1*|'[^']*'|.", date_format)
    ):
        if token in _FORMAT_FIELDS:
            pattern += f"({_FORMAT_FIELDS[token]})"
            letters.append(token[0])
        elif token.isalpha():
            raise ValueError(
                f"{token!r} is not a field of a date format; choose from {', '.join(_FORMAT_FIELDS)}"
            )
        else:
            pattern += re.escape(token.strip("'"))
    if any(letters.count(letter) != 1 for letter in "yMd"):
        raise ValueError(
            f"the date format {date_format!r} needs one year, one month and one day"
        )
    return date_from_parts(
        *(
            regexp_extract(text, rf"\A{pattern}\z", letters.index(letter) + 1)
            for letter in "yMd"
        )
    )
