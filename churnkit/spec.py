"""Names and constants that describe an activity log.

Every operator reads column names, event names and time constants from one
immutable ``LogSpec`` so that a log with other names can reuse the operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 18 fields of a music-streaming activity log, in stored order, with their types.
LOG_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.LongType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.LongType()),
    ("sessionId", T.LongType()),
    ("song", T.StringType()),
    ("status", T.LongType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
)

LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])
LOG_COLUMNS: tuple[str, ...] = tuple(n for n, _ in LOG_FIELDS)

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


@dataclass(frozen=True)
class LogSpec:
    """Column and event names of an activity log.

    ``ts`` holds epoch milliseconds (UTC).  Hours and dates derived from it are
    UTC and never depend on the session time zone.
    """

    user: str = "userId"
    session: str = "sessionId"
    ts: str = "ts"
    page: str = "page"
    song: str = "song"
    gender: str = "gender"
    length: str = "length"
    play_event: str = "NextSong"
    cancel_event: str = "Cancellation Confirmation"
    downgrade_event: str = "Downgrade"
    error_event: str = "Error"


DEFAULT_SPEC = LogSpec()

# Order of the six behavioural features in the user table and in model vectors.
FEATURE_COLUMNS: tuple[str, ...] = (
    "avg_play_hour",
    "gender_dum",
    "days_active",
    "n_sessions",
    "avg_sess_songs",
    "n_errors",
)

# Columns of the user table, in order.
USER_TABLE_COLUMNS: tuple[str, ...] = ("userId", "label") + FEATURE_COLUMNS
