"""UTC days and hours of timestamps, whatever the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(timestamp: str) -> Column:
    """The UTC date of column ``timestamp``."""
    return F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: str) -> Column:
    """The start of the UTC hour of column ``timestamp``."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
