"""UTC calendar days of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_day(at: Column | str) -> Column:
    """The UTC date on which a timestamp falls."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / DAY_MICROS).cast("int"))


def day_start(day: Column | str) -> Column:
    """The timestamp at which a UTC date begins."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * DAY_MICROS)
