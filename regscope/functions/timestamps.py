"""Timestamps as the registry API writes them, and ages relative to a date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def api_timestamp(c: Column | str) -> Column:
    """Clock time written in an API timestamp, its UTC offset ignored.

    The first 19 characters (``yyyy-MM-dd HH:mm:ss``, ``T`` read as a space)
    are parsed as a ``timestamp_ntz``; unreadable text gives NULL. The offset
    is dropped rather than applied, so the stored wall-clock date is the one
    the author saw.
    """
    col = F.col(c) if isinstance(c, str) else c
    clock = F.regexp_replace(F.substring(col, 1, 19), "T", " ")
    return F.when(clock.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), clock.try_cast("timestamp_ntz"))


def age_days(ts: Column | str, as_of: Column) -> Column:
    """Whole days from the date of ``ts`` to ``as_of``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.datediff(as_of, F.to_date(col))


def years_rounded(days: Column) -> Column:
    """Age in years of 365 days, rounded to one decimal (halves away from zero)."""
    return F.round(days / F.lit(365.0), 1)


def snapshot_date(raw_releases: DataFrame) -> _dt.date | None:
    """UTC date of the newest release record: the default reporting date.

    Computed once (a single-column aggregate) so every age in a report is
    measured against the moment the data was fetched, independent of the
    session time zone and of the day the report runs.
    """
    days = raw_releases.agg(
        F.floor(F.max(F.unix_seconds("fetched_at")) / F.lit(86400)).cast("long").alias("d")
    ).first()["d"]
    return None if days is None else _dt.date(1970, 1, 1) + _dt.timedelta(days=int(days))


def as_of_column(raw_releases: DataFrame, as_of=None) -> Column:
    """``as_of`` as a date literal: the given date, or the data's snapshot date."""
    if as_of is None:
        as_of = snapshot_date(raw_releases)
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        as_of = as_of.strftime("%Y-%m-%d")
    return F.lit(as_of).cast("date")
