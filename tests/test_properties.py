"""Properties of the user table on generated logs, the session time zone, and
the JSON-lines reader."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnkit.operators import features
from churnkit.sources.tables import read_events_json
from churnkit.spec import FEATURE_COLUMNS, LOG_COLUMNS, LOG_SCHEMA

PAGES = ["NextSong", "NextSong", "Error", "Cancellation Confirmation", "Home", "Downgrade", None]

event = st.fixed_dictionaries({
    "userId": st.sampled_from(["1", "2", " 2", "", None]),
    "sessionId": st.sampled_from([1, 2, 3, None]),
    "ts": st.one_of(st.none(), st.integers(0, 4 * 86_400_000)),
    "page": st.sampled_from(PAGES),
    "song": st.sampled_from(["a", "b", None]),
    "gender": st.sampled_from(["M", "F", None]),
})


def brute_force_user_table(rows):
    """The user table rules written out directly over Python rows."""
    clean = [r for r in rows if r["userId"] not in (None, "")]
    counts = Counter(r["gender"] for r in clean)
    values = sorted((g for g in counts if g is not None), key=lambda g: (-counts[g], g))
    index = {g: float(i) for i, g in enumerate(values)}
    index[None] = float(len(values))
    by_user = defaultdict(list)
    for r in clean:
        by_user[r["userId"]].append(r)
    out = {}
    for user, rs in by_user.items():
        plays = [r for r in rs if r["page"] == "NextSong"]
        hours = [(r["ts"] // 3_600_000) % 24 for r in plays if r["ts"] is not None]
        ts = [r["ts"] for r in rs if r["ts"] is not None]
        sessions = {r["sessionId"] for r in rs}
        songs = defaultdict(int)
        for r in plays:
            songs[r["sessionId"]] += r["song"] is not None
        genders = [r["gender"] for r in rs if r["gender"] is not None]
        errors = sum(r["page"] == "Error" for r in rs)
        out[user] = (
            int(any(r["page"] == "Cancellation Confirmation" for r in rs)),
            sum(hours) / len(hours) if hours else 0.0,
            index[max(genders) if genders else None],
            (max(ts) // 86_400_000 - min(ts) // 86_400_000) if ts else 0,
            len(sessions),
            sum(songs.values()) / len(songs) if songs else 0.0,
            errors,
        )
    return out


def to_frame(spark, rows):
    full = []
    for r in rows:
        row = dict.fromkeys(LOG_COLUMNS)
        row.update(r, itemInSession=0, method="GET", status=200)
        full.append(tuple(row[c] for c in LOG_COLUMNS))
    return spark.createDataFrame(full, LOG_SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=40))
def test_user_table_matches_brute_force(spark, rows):
    got = {r["userId"]: (r["label"],) + tuple(r[c] for c in FEATURE_COLUMNS)
           for r in features.user_features(to_frame(spark, rows)).collect()}
    expected = brute_force_user_table(rows)
    assert set(got) == set(expected)
    for user, values in expected.items():
        assert got[user] == pytest.approx(values), user


def test_session_time_zone_does_not_matter(spark, data_dir):
    log = spark.read.parquet(os.path.join(data_dir, "odd", "listen_events.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(features.user_features(log).collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = sorted(features.user_features(log).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc == other


def test_json_lines_reader(spark):
    folder = tempfile.mkdtemp(prefix="churnkit-json-")
    path = os.path.join(folder, "log.json")
    # Made-up lines; the second is deliberately broken JSON.
    with open(path, "w") as f:
        f.write('{"a":1}\n{bad\n{"a":2.5}\n')
    inferred = read_events_json(spark, path, infer_schema=True, cache=True)
    assert inferred.count() == 3
    assert dict(inferred.dtypes)["a"] == "double"
    assert inferred.where("_corrupt_record IS NOT NULL").count() == 1
    # A made-up log line in the fixed schema, written out and read back.
    event = {"userId": "5", "ts": int(dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc).timestamp() * 1000),
             "page": "NextSong", "length": 200.5, "song": "x", "sessionId": 3}
    with open(os.path.join(folder, "events.json"), "w") as f:
        f.write(json.dumps(event) + "\n")
    row = read_events_json(spark, os.path.join(folder, "events.json"), cache=True).collect()[0]
    assert row["ts"] == event["ts"] and row["length"] == 200.5 and row["artist"] is None
