"""Equal rows are found by hash first and then compared whole; tables are not shuffled for it."""

from __future__ import annotations

import pytest

from churnkit.operators import equal_rows
from churnkit.operators.behaviour import duplicate_events
from churnkit.operators.feed import new_distinct_events
from churnkit.spec import LOG_COLUMNS, LOG_SCHEMA
from tests.compare import as_multiset


def event(**fields):
    return tuple({"page": "Home", "userId": "7", "ts": 5, **fields}.get(c) for c in LOG_COLUMNS)


# The hash skips NULLs, so these two different events share theirs.
ARTIST, AUTH = event(artist="x"), event(auth="x")


@pytest.fixture(params=[equal_rows.MAX_BROADCAST_HASHES, 0])
def limit(request, monkeypatch):
    monkeypatch.setattr(equal_rows, "MAX_BROADCAST_HASHES", request.param)
    return request.param


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_counted_exactly(spark, limit):
    rows = [event(length=float("nan")), event(length=float("nan")), event(length=0.0), event(length=-0.0),
            event(length=1.0), ARTIST, AUTH, event(song="y"), event(song="y"), event(song="y")]
    found = duplicate_events(spark.createDataFrame(rows, LOG_SCHEMA))
    assert sorted((str(r.length), r.song, r.n_copies) for r in found.collect()) == [
        ("0.0", None, 2), ("None", "y", 3), ("nan", None, 2)]
    assert ("BroadcastHashJoin" in plan(found)) == (limit > 0)


def test_only_events_equal_to_a_log_row_are_known(spark, limit):
    log = spark.createDataFrame([ARTIST, event(length=-0.0), event(ts=None), event(ts=6)], LOG_SCHEMA)
    feed = [ARTIST, AUTH, AUTH, event(length=0.0), event(ts=None), event(ts=None, song="y")]
    added = new_distinct_events(spark.createDataFrame(feed, LOG_SCHEMA), log)
    assert as_multiset(added.collect()) == as_multiset([AUTH, event(ts=None, song="y")])


def test_a_log_is_not_shuffled_whole_to_find_known_events(spark, tmp_path):
    # More candidates than are broadcast by size.
    path = str(tmp_path / "log")
    spark.createDataFrame([event(ts=i) for i in range(500)], LOG_SCHEMA).write.parquet(path)
    log = spark.read.parquet(path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        added = new_distinct_events(spark.createDataFrame([event(ts=i) for i in range(490, 510)], LOG_SCHEMA), log)
        assert "SortMergeJoin" not in plan(added)
        assert sorted(r.ts for r in added.collect()) == list(range(500, 510))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
