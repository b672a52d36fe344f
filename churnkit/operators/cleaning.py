"""Cleaning, flagging and selecting events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions import flag, is_clean_user, on_page, page_is
from churnkit.spec import DEFAULT_SPEC, FEATURE_COLUMNS, LogSpec


def clean_events(df: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Drop events without a user (NULL or '' id); every other row is kept as is.

    Ids are compared exactly: ids of spaces survive, and repeated rows stay.
    """
    return df.where(is_clean_user(spec.user))


def anonymous_events(df: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Events whose user id is exactly '' (a NULL id is not listed)."""
    return df.where(F.col(spec.user) == F.lit(""))


def flag_event(df: DataFrame, event: str, name: str, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Add int column ``name``: 1 where page equals ``event`` exactly, else 0 (also for NULL)."""
    return df.withColumn(name, flag(page_is(spec.page, event)))


def flag_churn(df: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``churn`` = 1 on cancellation confirmations."""
    return flag_event(df, spec.cancel_event, "churn", spec)


def churn_events(df: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """The cancellation confirmation events, flagged."""
    return flag_churn(df.where(on_page(spec.page, spec.cancel_event)), spec)


def downgrade_events(df: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Downgrade page events flagged with ``downgrade`` = 1, the alternative churn signal."""
    return flag_event(df.where(on_page(spec.page, spec.downgrade_event)), spec.downgrade_event, "downgrade", spec)


def select_events(df: DataFrame, pages: Sequence[str], spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep events whose page is one of ``pages`` (exact match)."""
    return df.where(F.col(spec.page).isin(list(pages)))


TIMELINE_COLUMNS = ("artist", "itemInSession", "length", "level", "page", "sessionId", "churn", "ts")


def user_timeline(df: DataFrame, user: str, n: int = 10, spec: LogSpec = DEFAULT_SPEC,
                  columns: Sequence[str] = TIMELINE_COLUMNS) -> DataFrame:
    """One user's earliest ``n`` events with the columns of a churn story.

    The id is compared as text.  Ties on ``ts`` are broken by the other output
    columns so that the prefix is well defined; Spark plans the sort and limit
    as a per-partition top-k, so no full sort happens.
    """
    rows = flag_churn(df.where(F.col(spec.user) == F.lit(user)), spec).select(*columns)
    order = [F.col(spec.ts).asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in columns if c != spec.ts
    ]
    return rows.orderBy(*order).limit(n)


def fill_features(users: DataFrame, value: float = 0,
                  columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Replace NULL (and NaN) in the feature columns with ``value``."""
    return users.fillna(value, subset=list(columns))
