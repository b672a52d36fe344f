"""A hand-made 15-event log whose expected results are worked out by hand.

All names and values are made up for the tests.  Times are UTC.
"""

from __future__ import annotations

import datetime as dt

from churnkit.spec import LOG_COLUMNS, LOG_SCHEMA


def ms(text: str) -> int:
    t = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


# (userId, sessionId, time, page, song, gender)
GOLDEN_EVENTS = [
    ("1", 10, "2024-01-01 01:00:00", "NextSong", "a", "M"),
    ("1", 10, "2024-01-01 03:00:00", "NextSong", "b", "M"),
    ("1", 11, "2024-01-02 05:00:00", "NextSong", "c", "M"),
    ("1", 11, "2024-01-02 06:00:00", "Error", None, "M"),
    ("1", 11, "2024-01-02 07:00:00", "Cancellation Confirmation", None, "M"),
    ("2", 10, "2024-01-01 23:59:59.999", "NextSong", "a", "F"),
    ("2", 10, "2024-01-02 00:00:00", "NextSong", None, "F"),
    ("2", 12, "2024-01-02 01:00:00", "Downgrade", None, "F"),
    ("3", 13, "2024-01-01 12:00:00", "Home", None, "M"),
    ("u4", 14, "2024-01-01 08:00:00", "NextSong", "d", "M"),
    ("u4", 14, "2024-01-01 09:00:00", "NextSong", "e", "M"),
    ("u4", 14, "2024-01-01 09:00:00", "Cancellation Confirmation", None, "M"),
    ("u4", 15, "2024-01-03 10:00:00", "NextSong", None, "M"),
    ("", 16, "2024-01-01 02:00:00", "Home", None, None),
    (None, 17, "2024-01-01 02:00:00", "Home", None, None),
]


def golden_log(spark):
    rows = []
    for user, session, time, page, song, gender in GOLDEN_EVENTS:
        row = dict.fromkeys(LOG_COLUMNS)
        row.update(userId=user, sessionId=session, ts=ms(time), page=page, song=song,
                   gender=gender, itemInSession=0, method="GET", status=200)
        rows.append(tuple(row[c] for c in LOG_COLUMNS))
    return spark.createDataFrame(rows, LOG_SCHEMA)


# Expected unfilled user table: userId, label, avg_play_hour, gender_dum,
# days_active, n_sessions, avg_sess_songs, n_errors.
GOLDEN_USERS = {
    "1": (1, 3.0, 0.0, 1, 2, 1.5, 1),
    "2": (0, 11.5, 1.0, 1, 2, 1.0, None),
    "3": (0, None, 0.0, 0, 1, None, None),
    "u4": (1, 9.0, 0.0, 2, 2, 1.0, None),
}
