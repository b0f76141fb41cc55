"""Exact arithmetic for money and counts, including sums that return 0 instead of null on empty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.sources.schemas import TOTAL, WIDE_PRICE


def round_to_cents(amount: Column) -> Column:
    """Round an exact decimal amount half up to cents."""
    return amount.cast(WIDE_PRICE)


def charged_total() -> Column:
    """Return the amount charged for an order line: quantity times unit price."""
    return F.col("quantity") * F.col("final_price")


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def sum_units(units: Column | str) -> Column:
    """Return the sum of the non-null quantities, or 0 if there are none."""
    return F.coalesce(F.sum(units), F.lit(0))


def null_to_zero(column_name: str) -> Column:
    """Replace nulls with 0, keeping the column name."""
    return F.coalesce(column_name, F.lit(0)).alias(column_name)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient. Unlike ``/``, this is exact for all integer and decimal inputs."""
    return F.call_function("div", dividend, F.lit(divisor))


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``."""
    return F.greatest(low, F.least(value, high))


def truncate_to_count(score: Column, at_least: int) -> Column:
    """Truncate a score to an integer. Rounding to six decimals first keeps 16.9999999 from becoming 16.

    Raises an error if the score overflows an integer.
    """
    count = F.greatest(F.round(score, 6), F.lit(at_least)).try_cast("int")
    return F.coalesce(
        count,
        F.raise_error(F.concat(F.lit("Too large for a count: "), score.cast("string"))),
    )
