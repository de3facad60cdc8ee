"""The calendar dimension: one row per day with its integer key and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.dates import date_key
from strongroom.schemas import CALENDAR_END, CALENDAR_START

MAX_BROADCAST_DAYS = 200_000
"""A calendar of at most this many days (about 550 years, a few MB) is broadcast to joins."""


def _day(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def calendar_columns(full_date: Column) -> list[Column]:
    """The eight calendar columns of a date, in the dimension's order."""
    return [
        date_key(full_date).alias("date_id"),
        full_date.alias("full_date"),
        F.year(full_date).cast("int").alias("year"),
        F.quarter(full_date).cast("int").alias("quarter"),
        F.month(full_date).cast("int").alias("month"),
        F.date_format(full_date, "MMMM").alias("month_name"),
        F.date_format(full_date, "EEEE").alias("day_of_week"),
        F.dayofweek(full_date).isin(1, 7).alias("is_weekend"),
    ]


def calendar_dimension(spark: SparkSession, start: str | dt.date = CALENDAR_START,
                       end: str | dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    The days come from ``spark.range`` so the table is built in parallel; its size is known from
    the parameters alone.
    """
    first, last = _day(start), _day(end)
    n_days = (last - first).days + 1
    if n_days < 0:
        raise ValueError(f"calendar ends before it starts: {first} .. {last}")
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(0, n_days).select(*calendar_columns(day))


def calendar_covering(spark: SparkSession, timestamps: DataFrame, column: str = "execution_timestamp",
                      start: str | dt.date = CALENDAR_START, end: str | dt.date = CALENDAR_END) -> DataFrame:
    """The calendar from ``start`` to ``end``, widened to the first and last non-NULL date of
    ``timestamps[column]`` where those lie outside. NULLs and repeated rows change nothing."""
    bounds = timestamps.agg(
        F.least(F.lit(_day(start)), F.min(F.to_date(column))).alias("lo"),
        F.greatest(F.lit(_day(end)), F.max(F.to_date(column))).alias("hi"),
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def broadcastable_calendar(calendar: DataFrame, n_days: int) -> DataFrame:
    """Mark a calendar of known size for broadcast joins when it is small enough."""
    return F.broadcast(calendar) if n_days <= MAX_BROADCAST_DAYS else calendar


def default_calendar(spark: SparkSession, start: str | dt.date = CALENDAR_START,
                     end: str | dt.date = CALENDAR_END) -> DataFrame:
    """The calendar used to validate date keys, ready to join: broadcast when its size allows."""
    n_days = (_day(end) - _day(start)).days + 1
    return broadcastable_calendar(calendar_dimension(spark, start, end), n_days)
