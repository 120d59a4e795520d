"""Helpers for tables that have one row per day, month or snapshot.

These tables grow with elapsed time rather than traffic volume, so unpartitioned windows are safe.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lag, sequence, unix_date


def with_previous_period(df: DataFrame, period_col: str) -> DataFrame:
    """Add `previous_<period_col>`, the preceding period in the table, regardless of gaps."""
    return df.withColumn(
        f"previous_{period_col}", lag(period_col).over(Window.orderBy(period_col))
    )


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Add a row of nulls for each missing `day` between the table's first and last day."""
    date_range = daily.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    return date_range.select(explode("days").alias("day")).join(daily, "day", "left")


def days_window(start: int, end: int) -> WindowSpec:
    """Return a range window from `start` to `end` calendar days relative to each row's `day`."""
    return Window.orderBy(unix_date("day")).rangeBetween(start, end)
