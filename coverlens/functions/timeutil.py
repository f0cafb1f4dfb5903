"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS["day"])).cast("int"))


def utc_trunc(ts: str | Column, unit: str) -> Column:
    """The timestamp truncated to a whole UTC second, minute, hour or day."""
    c = F.col(ts) if isinstance(ts, str) else ts
    step = F.lit(_MICROS[unit])
    return F.timestamp_micros(F.floor(F.unix_micros(c) / step) * step)
