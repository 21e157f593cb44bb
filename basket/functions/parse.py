"""Strict conversions of feed text to the fact table's types.

Each function returns NULL where the text does not convert; the caller turns
a non-NULL input that became NULL into a rule violation.  Conversions never
go through floating point: amounts are parsed as decimals and rounded to
cents with halves away from zero, as the table's DECIMAL(10,2) columns do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basket.schema import MONEY

# An optionally signed ASCII decimal integer, optionally surrounded by spaces.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# An optionally signed ASCII decimal number with an optional exponent, optionally surrounded by spaces.
NUMBER_TEXT = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"
# A calendar date written YYYY-MM-DD.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Seconds beyond this magnitude (about 285,000 years) cannot form a timestamp.
MAX_ABS_SECONDS = 9_000_000_000_000


def parse_int(text: Column) -> Column:
    """32-bit integer from integer text; NULL for '7.0', '2.5', 'abc', '', fullwidth digits or overflow."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("int"))


def parse_long(text: Column) -> Column:
    """64-bit integer from integer text, NULL otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint"))


def parse_money(text: Column) -> Column:
    """DECIMAL(10,2) amount: the number rounded to cents, halves away from zero.

    NULL for 'nan', 'abc', '' and for values that do not fit DECIMAL(10,2)
    after rounding.  The intermediate DECIMAL(38,28) holds every value that
    can fit, with 28 places, so rounding happens once and exactly.
    """
    exact = F.trim(text).try_cast("decimal(38,28)")
    return F.when(text.rlike(NUMBER_TEXT), F.round(exact, 2).try_cast(MONEY))


def parse_date(text: Column) -> Column:
    """Date from YYYY-MM-DD text; NULL for impossible dates (2025-02-30) and other layouts."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def assemble_timestamp(day_text: Column, seconds_text: Column) -> Column:
    """Purchase time: the date at midnight plus the seconds, rolling into other days.

    NULL when either part is missing or does not convert.
    """
    day = parse_date(day_text)
    seconds = parse_long(seconds_text)
    usable = day.isNotNull() & seconds.isNotNull() & (F.abs(seconds) <= F.lit(MAX_ABS_SECONDS))
    return F.when(usable, F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz")))


def trim_trailing_spaces(text: Column) -> Column:
    """The text without trailing spaces (as a VARCHAR column stores it)."""
    return F.rtrim(text)
