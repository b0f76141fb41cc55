"""SQL views over the source tables and the trading calendar, for ad hoc queries."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillworks.operators.calendar import event_days
from tillworks.sources.inputs import read_table
from tillworks.sources.schemas import SOURCE_TABLE_SCHEMAS

_IS_HOLIDAY_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION is_holiday(asked DATE) RETURNS BOOLEAN
RETURN EXISTS (SELECT 1 FROM event_days WHERE calendar_day = asked AND day_type = 'holiday')
"""


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each source table found in ``data_dir`` as a temporary view of the same name and return the view names.

    If calendar events exist, also register the ``event_days`` view and the ``is_holiday(date)`` SQL function.
    """
    views = {}
    for name in SOURCE_TABLE_SCHEMAS:
        with suppress(FileNotFoundError):
            views[name] = read_table(spark, data_dir, name)
    if "calendar_events" in views:
        event_days_df = event_days(views["calendar_events"])
        views["event_days"] = event_days_df.select(
            "calendar_day", "day_type", F.col("holiday.name").alias("holiday_name")
        )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    if "event_days" in views:
        spark.sql(_IS_HOLIDAY_SQL)
    return list(views)
