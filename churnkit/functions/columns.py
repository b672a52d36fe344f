"""Reusable column expressions over epoch-millisecond times, ids and pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnkit.spec import MS_PER_DAY, MS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day (0-23, int) of an epoch-millisecond value; NULL stays NULL.

    Computed from the epoch value alone (floor division, exact for any date
    within hundreds of millennia), so it ignores the session time zone.
    """
    return F.pmod(F.floor(_col(ts) / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 (UTC) of an epoch-millisecond value, as bigint."""
    return F.floor(_col(ts) / F.lit(MS_PER_DAY)).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def first_ms_from(time: str | Column) -> Column:
    """First whole epoch millisecond that is not before a timestamp.

    An epoch-millisecond value is at or after the timestamp exactly when it is
    at least this number.
    """
    return F.ceil(F.unix_micros(_col(time)) / F.lit(1000))


def utc_week_number(ts: str | Column) -> Column:
    """Number of the Monday-based UTC week of an epoch-millisecond value; week 0 holds 1970-01-01."""
    return F.floor((utc_day_number(ts) + F.lit(3)) / F.lit(7))


def week_start(week: str | Column) -> Column:
    """The Monday that begins a numbered week, as a date."""
    return F.date_from_unix_date((_col(week) * F.lit(7) - F.lit(3)).cast("int"))


def is_clean_user(user: str | Column) -> Column:
    """True for events that carry a user: id neither NULL nor ''.

    Ids are compared exactly, so ids made of or padded with spaces are kept.
    The result is never NULL.
    """
    c = _col(user)
    return c.isNotNull() & (c != F.lit(""))


def page_is(page: str | Column, event: str) -> Column:
    """Exact page match that is False (not NULL) for a NULL page."""
    return F.coalesce(_col(page) == F.lit(event), F.lit(False))


def on_page(page: str | Column, event: str) -> Column:
    """Exact page match for filters: plain equality, which the Parquet scan can use to skip row groups."""
    return _col(page) == F.lit(event)


def flag(cond: Column) -> Column:
    """1 where ``cond`` is true, otherwise 0 (also for NULL), as int."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def id_bucket(user: str | Column, seed: int = 42, buckets: int = 100) -> Column:
    """Stable bucket of an id: first 8 hex digits of md5('<seed>:' || id) mod ``buckets``.

    Depends on the id's text alone, never on row order or partitioning, so it
    gives repeatable splits, folds and samples.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(user)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
