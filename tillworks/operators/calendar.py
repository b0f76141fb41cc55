"""Trading calendar: holidays, promotion days and scheduling of new promotions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import null_to_zero
from tillworks.functions.dates import (
    TRADING_YEAR,
    days_of_year,
    order_date,
    season_of_month,
)
from tillworks.functions.draws import SEED, random_int64
from tillworks.operators.groups import last_per_key
from tillworks.operators.ordering import with_row_number

DAYS_AFTER_HOLIDAY = 3
NORMAL_DAY = "Normal Day"


def _is_holiday() -> Column:
    return F.col("kind") == "holiday"


def expand_holiday_rules(
    rules: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Expand rules that recur on a fixed ``month`` and ``day`` into yearly calendar events.

    ``rules`` must also have ``rule_no`` (under a million), ``name`` and ``days_before``; other columns
    pass through. Later years and rules get higher event numbers, so they take precedence when periods overlap.
    """
    return (
        rules.withColumn(
            "year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
        )
        .withColumns(
            {
                "event_no": F.col("year").cast("long") * 1_000_000 + F.col("rule_no"),
                "kind": F.lit("holiday"),
                "event_date": F.format_string(
                    "%04d-%d-%d", "year", "month", "day"
                ).try_cast("date"),
            }
        )
        .filter(F.col("event_date").isNotNull())
        .drop("rule_no", "year", "month", "day")
    )


def extrapolate_holidays(
    events: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Generate events for each holiday's missing years by copying its latest entry to the same month and day.

    Numbering continues from the highest ``event_no``, ordered by year and then by source event number.
    """
    holidays = events.filter(_is_holiday())
    rules = last_per_key(holidays, ["name"], ["event_no"]).withColumns(
        {
            "pattern": F.col("event_no"),
            "rule_no": F.lit(0),
            "month": F.month("event_date"),
            "day": F.day("event_date"),
        }
    )
    year = F.year("event_date").alias("year")
    missing_events = expand_holiday_rules(rules, first_year, last_year).select(
        "*", year
    )
    missing_events = missing_events.join(
        holidays.select("name", year), ["name", "year"], "left_anti"
    )
    event_no = events.agg(F.max("event_no")).scalar() + F.col("place")
    numbered = with_row_number(missing_events, "place", order_by=["year", "pattern"])
    return numbered.withColumn("event_no", event_no).select(*events.columns)


def event_days(events: DataFrame) -> DataFrame:
    """Return one row per ``calendar_day`` covered by an event, with its ``day_type`` and effective ``holiday``.

    A holiday runs from ``days_before`` its date until three days after; when holidays overlap, the highest
    ``event_no`` takes precedence. A discount event covers only its date and is overridden by any holiday.
    """
    start_date = F.date_sub(
        "event_date", F.when(_is_holiday(), F.col("days_before")).otherwise(0)
    )
    end_date = F.date_add(
        "event_date", F.when(_is_holiday(), DAYS_AFTER_HOLIDAY).otherwise(0)
    )
    holiday = F.max_by(
        F.struct(*events.columns), F.when(_is_holiday(), F.col("event_no"))
    )
    return (
        events.filter(
            F.col("kind").isin("holiday", "discount") & (start_date <= end_date)
        )
        .withColumn("calendar_day", F.explode(F.sequence(start_date, end_date)))
        .groupBy("calendar_day")
        .agg(holiday.alias("holiday"))
        .withColumn(
            "day_type",
            F.when(F.col("holiday").isNull(), "discount").otherwise("holiday"),
        )
    )


def with_calendar(df: DataFrame, events: DataFrame, date_col: str) -> DataFrame:
    """Add the ``day_type`` ('holiday', 'discount' or 'normal') and ``holiday`` event for the date in ``date_col``."""
    calendar_lookup = event_days(events).withColumnRenamed("calendar_day", date_col)
    # Safe to broadcast: at most one row per calendar day, regardless of data volume.
    return df.join(F.broadcast(calendar_lookup), date_col, "left").fillna(
        {"day_type": "normal"}
    )


def day_kind() -> Column:
    """Map the ``day_type`` column to 'Holiday' or 'Normal Day'."""
    return F.when(F.col("day_type") == "holiday", "Holiday").otherwise(NORMAL_DAY)


def is_discounted() -> Column:
    """Return whether discounts apply to the row's ``day_type``: true on both discount days and holidays."""
    return F.col("day_type") != "normal"


def holiday_restock_dates(events: DataFrame) -> DataFrame:
    """Return each holiday's restock start date, which is the second day of its period."""
    return events.filter(_is_holiday()).select(
        F.date_sub("event_date", F.col("days_before") - 1).alias("restock_date")
    )


def discount_dates(events: DataFrame) -> DataFrame:
    """Return the distinct dates of discount events."""
    return (
        events.filter(F.col("kind") == "discount")
        .select(F.col("event_date").alias("discount_date"))
        .distinct()
    )


def holiday_lookup(events: DataFrame) -> DataFrame:
    """Return each day in a holiday period with its effective holiday and a restock start flag."""
    restock_dates = holiday_restock_dates(events).distinct()
    return (
        event_days(events)
        .filter(F.col("day_type") == "holiday")
        .join(restock_dates, F.col("calendar_day") == F.col("restock_date"), "left")
        .select(
            "calendar_day",
            F.col("holiday.name").alias("holiday_name"),
            "holiday.event_no",
            F.col("restock_date").isNotNull().alias("restock_start"),
        )
    )


def _build_date_spine(events: DataFrame, year: int, date_col: str) -> DataFrame:
    return events.sparkSession.range(0, 1, 1, 1).select(
        F.explode(days_of_year(year)).alias(date_col)
    )


def trading_calendar(
    events: DataFrame, order_lines: DataFrame, year: int = TRADING_YEAR
) -> DataFrame:
    """Return one row per day of ``year`` with its holiday, discount flag, season, weekday and order line count."""
    lines_per_day = order_lines.groupBy(order_date().alias("calendar_day")).agg(
        F.count("*").alias("lines")
    )
    return (
        with_calendar(
            _build_date_spine(events, year, "calendar_day"), events, "calendar_day"
        )
        .join(lines_per_day, "calendar_day", "left")
        .select(
            "calendar_day",
            F.coalesce("holiday.name", F.lit(NORMAL_DAY)).alias("holiday_name"),
            is_discounted().cast("int").alias("discount_flag"),
            season_of_month(F.month("calendar_day")).alias("season"),
            F.weekday("calendar_day").alias("weekday"),
            null_to_zero("lines"),
        )
    )


def promotion_periods(
    events: DataFrame,
    year: int = TRADING_YEAR,
    period_lengths: Sequence[int] = (1, 3, 7),
    sample_size: int = 15,
    seed: int = SEED,
) -> DataFrame:
    """Return all holiday-free periods starting in ``year``, randomly flagging ``sample_size`` of them as ``picked``."""
    key_cols = ["start_date", "length_days"]
    period_days = (
        _build_date_spine(events, year, "start_date")
        .withColumn("length_days", F.explode(F.lit(list(period_lengths))))
        .withColumn("end_date", F.date_add("start_date", F.col("length_days") - 1))
        .withColumn("day", F.explode(F.sequence("start_date", "end_date")))
    )
    candidates = (
        with_calendar(period_days, events, "day")
        .groupBy(*key_cols, "end_date")
        .agg(F.every(F.col("day_type") != "holiday").alias("free"))
        .filter("free")
    )
    sampled = candidates.orderBy(
        random_int64("promotion", *key_cols, seed=seed), *key_cols
    ).limit(sample_size)
    return candidates.join(
        sampled.select(*key_cols, F.lit(True).alias("picked")), key_cols, "left"
    ).select(*key_cols, "end_date", F.col("picked").isNotNull().alias("picked"))


def promotion_dates(periods: DataFrame) -> DataFrame:
    """Return the distinct dates covered by the promotion periods flagged as ``picked``."""
    days = F.explode(F.sequence("start_date", "end_date"))
    return periods.filter("picked").select(days.alias("discount_date")).distinct()
