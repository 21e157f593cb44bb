"""Calendar helpers: purchase dates, reporting periods and period starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from basket.schema import SCALES

DateLike = str | dt.date


def as_date(value: DateLike) -> dt.date:
    """Parse ``YYYY-MM-DD`` text or pass a date through."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def local_timestamp(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock time.

    Built from text, so it does not depend on the time zone of the Python
    process or of the Spark session (a Python datetime literal would be
    read as an instant in one of them).
    """
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def purchase_date(col: str = "purchase_datetime") -> Column:
    """Calendar date of a purchase timestamp."""
    return F.to_date(F.col(col))


def in_period(start: DateLike, end: DateLike, col: str = "purchase_datetime") -> Column:
    """Rows whose calendar date lies in ``[start, end]``, both ends inclusive.

    Written as a half-open timestamp range (``start 00:00 <= ts < end+1 00:00``)
    rather than ``to_date(ts) BETWEEN``: the two are equal, but only the range
    form reaches the Parquet reader as a pushed filter and can skip row groups
    and partitions.
    """
    lo = as_date(start)
    hi = as_date(end) + dt.timedelta(days=1)
    ts = F.col(col)
    return (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))


def normalise_scale(scale: str) -> str:
    """Lower-case, trimmed scale name; raises on anything but the supported scales."""
    name = (scale or "").strip().lower()
    if name not in SCALES:
        raise ValueError(f"unsupported period scale {scale!r}; expected one of {', '.join(SCALES)}")
    return name


def period_start(scale: str, date_col: Column) -> Column:
    """First day of the period of ``scale`` that contains ``date_col`` (a date).

    ``day`` keeps the date itself; ``week`` starts on Monday.  Unknown scales
    raise instead of silently returning NULL, which would merge all sales into
    one period.
    """
    name = normalise_scale(scale)
    if name == "day":
        return date_col
    return F.trunc(date_col, name)


def month_start(date_col: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(date_col, "month")


def scale_period_start(scale_col: Column, date_col: Column) -> Column:
    """Like :func:`period_start`, with the scale taken from a (normalised) column."""
    return (
        F.when(scale_col == "day", date_col)
        .when(scale_col == "week", F.trunc(date_col, "week"))
        .when(scale_col == "month", F.trunc(date_col, "month"))
        .when(scale_col == "quarter", F.trunc(date_col, "quarter"))
        .when(scale_col == "year", F.trunc(date_col, "year"))
    )
