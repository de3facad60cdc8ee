"""Date keys and time buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: str | Column) -> Column:
    """The integer ``yyyyMMdd`` key of a date."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def hour_start(ts: str | Column) -> Column:
    """Start of the clock hour holding ``ts``, built from its fields so that no session zone (and
    no daylight-saving gap) is involved."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def wall_clock(value: dt.datetime) -> Column:
    """A timestamp literal without a zone: the same wall-clock time whatever the session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def clock_micros(ts: str | Column) -> Column:
    """Microseconds since 1970 on a clock without zones, from the fields of ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return ((days * 24 + F.hour(ts)) * 60 + F.minute(ts)) * 60_000_000 + (seconds * 1_000_000).cast("long")
