"""Time parsing and time keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action times are written with a one- or two-digit hour.
ACTION_TIME_PATTERN = "yyyy-MM-dd H:mm:ss"
# Order feed times always have two-digit hours.
ORDER_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def parse_action_time(col: str | Column) -> Column:
    """A UTC timestamp, or null when the text is not a real time in that layout."""
    return F.try_to_timestamp(F.col(col) if isinstance(col, str) else col, F.lit(ACTION_TIME_PATTERN))


def from_epoch_ms(col: str | Column) -> Column:
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def to_epoch_ms(col: str | Column) -> Column:
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def time_keys(ts: str | Column) -> dict[str, Column]:
    """Day, hour and minute keys of a timestamp in the layouts the reports use."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return {
        "day": F.date_format(t, "yyyy-MM-dd"),
        "hour": F.date_format(t, "HH"),
        "hour_minute": F.date_format(t, "HH:mm"),
        "day_key": F.date_format(t, "yyyyMMdd"),
        "minute_key": F.date_format(t, "yyyyMMddHHmm"),
        "day_hour": F.date_format(t, "yyyy-MM-dd_HH"),
    }


def floor_to(col: str | Column, size_ms: int) -> Column:
    """Epoch-aligned bucket start, in ms, of an epoch-ms column."""
    c = F.col(col) if isinstance(col, str) else col
    return c - F.pmod(c, F.lit(size_ms))
