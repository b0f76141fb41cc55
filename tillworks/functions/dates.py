"""Calendar arithmetic in store-local time, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SEASONS = ("Winter", "Spring", "Summer", "Fall")

# Default year that jobs process.
TRADING_YEAR = 2024
# Sentinel return timestamp that tills record for items that were never returned.
NEVER_RETURNED = datetime(1900, 1, 1)


def timestamp_ntz_literal(ts: datetime) -> Column:
    """Build a timestamp literal without a time zone."""
    return F.lit(ts.isoformat(" ")).cast("timestamp_ntz")


def order_date() -> Column:
    """Return the date of an order line."""
    return F.col("order_datetime").cast("date")


def month_start(day: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def name_at(names: tuple[str, ...], index: Column) -> Column:
    """Return the element of ``names`` at the zero-based ``index``."""
    return F.get(F.lit(list(names)), index)


def season_of_month(month: Column) -> Column:
    """Map a month number to its season. Each season spans three full months, with winter starting in December."""
    return name_at(SEASONS, (month % 12 / 3).cast("int"))


def days_of_year(year: int) -> Column:
    """Return an array of every date in ``year``."""
    return F.sequence(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 31)))


def within_year(ts: Column, year: int) -> Column:
    """Check whether a timestamp falls in ``year``, using a range to allow Parquet predicate pushdown."""
    return (ts >= timestamp_ntz_literal(datetime(year, 1, 1))) & (
        ts < timestamp_ntz_literal(datetime(year + 1, 1, 1))
    )


def time_of_day(ts: Column) -> Column:
    """Return the interval since midnight."""
    return ts - ts.cast("date").cast("timestamp_ntz")


def period_start_date(ts: Column, anchor: Column, period_days: Column) -> Column:
    """Return the start date of the period containing ``ts``.

    Periods extend forward and backward from ``anchor``, so their boundaries fall at its time of day.
    """
    day = (ts - time_of_day(anchor)).cast("date")
    return F.date_sub(day, F.pmod(F.datediff(day, anchor.cast("date")), period_days))
