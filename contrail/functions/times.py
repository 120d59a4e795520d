"""Conversions between snapshot IDs, epoch seconds and timestamps.

All conversions use UTC and are independent of the session time zone.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    expr,
    format_string,
    lit,
    make_date,
    nullif,
    pmod,
    regexp_extract,
    substring,
    timestamp_seconds,
    try_subtract,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from contrail.functions import ColumnOrName, as_column
from contrail.functions.numbers import floor_div
from contrail.naming import checked_snapshot_id, snapshot_name_pattern

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def _substring_as_int(text: ColumnOrName, start: int, length: int) -> Column:
    return substring(text, start, length).cast("int")


def is_in_snapshots(snapshot_ids: Iterable[str]) -> Column:
    """Return true for rows in the given snapshots. Faster to build than `isin` for many IDs."""
    quoted_ids = [
        f"'{snapshot_id}'" for snapshot_id in map(checked_snapshot_id, snapshot_ids)
    ]
    return (
        expr(f"snapshot_id IN ({', '.join(quoted_ids)})") if quoted_ids else lit(False)
    )


def snapshot_day(snapshot_id: ColumnOrName = "snapshot_id") -> Column:
    """Extract the date from a snapshot ID."""
    return make_date(
        _substring_as_int(snapshot_id, 1, 4),
        _substring_as_int(snapshot_id, 5, 2),
        _substring_as_int(snapshot_id, 7, 2),
    )


def snapshot_month(snapshot_id: ColumnOrName = "snapshot_id") -> Column:
    """Extract the month from a snapshot ID, formatted as yyyy-MM."""
    return concat(substring(snapshot_id, 1, 4), lit("-"), substring(snapshot_id, 5, 2))


def snapshot_seconds(snapshot_id: ColumnOrName = "snapshot_id") -> Column:
    """Convert a snapshot ID to epoch seconds."""
    return (
        unix_date(snapshot_day(snapshot_id)).cast("long") * DAY
        + _substring_as_int(snapshot_id, 10, 2) * HOUR
        + _substring_as_int(snapshot_id, 12, 2) * 60
        + _substring_as_int(snapshot_id, 14, 2)
    )


def timestamp_to_snapshot_id(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a snapshot ID, truncated to the second."""
    second_of_day = pmod(unix_seconds(timestamp), lit(DAY))
    return format_string(
        "%s_%02d%02d%02d",
        date_format(utc_date(timestamp), "yyyyMMdd"),
        floor_div(second_of_day, HOUR),
        floor_div(second_of_day % HOUR, 60),
        second_of_day % 60,
    )


def extract_snapshot_id(file_name: ColumnOrName, prefix: str) -> Column:
    """Extract the snapshot ID from a file name; null for non-matching names and invalid dates."""
    snapshot_id = nullif(
        regexp_extract(file_name, rf"\A{snapshot_name_pattern(prefix)}\z", 1), lit("")
    )
    date_str = concat_ws(
        "-",
        substring(snapshot_id, 1, 4),
        substring(snapshot_id, 5, 2),
        substring(snapshot_id, 7, 2),
    )
    return when(date_str.try_cast("date").isNotNull(), snapshot_id)


def seconds_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999."""
    seconds = as_column(seconds)
    return when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        timestamp_seconds(seconds),
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_seconds(timestamp), DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp, formatted as yyyy-MM."""
    return date_format(utc_date(timestamp), "yyyy-MM")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes between two timestamps; negative if `end` precedes `start`."""
    return try_subtract(unix_micros(end), unix_micros(start)) / 60e6


def follows_within(earlier: ColumnOrName, later: ColumnOrName, seconds: int) -> Column:
    """Return true if `later` is at most `seconds` after `earlier`; false on null or overflow."""
    return coalesce(try_subtract(later, earlier) <= seconds, lit(False))
