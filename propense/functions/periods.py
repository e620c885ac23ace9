"""Truncation of ``timestamp_ntz`` columns to calendar periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def truncate_to_week(timestamp_col: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(truncate_to_day(timestamp_col), "week")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Return the start of the hour. Avoids ``date_trunc``, which is affected by the session time zone and DST."""
    parts = [
        extract(timestamp_col) for extract in (F.year, F.month, F.dayofmonth, F.hour)
    ]
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))
