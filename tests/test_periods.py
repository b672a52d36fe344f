"""Subscription periods against a brute-force count on random logs.

The random logs have few users (so some hold most rows), NULL and '' ids,
NULL timestamps, tied timestamps and repeated rows.
"""

from __future__ import annotations

import random

import pytest

from churnkit.operators import behaviour
from churnkit.spec import LOG_COLUMNS, LOG_SCHEMA


def random_log(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        row = dict.fromkeys(LOG_COLUMNS)
        row["userId"] = rnd.choice(["7", "7", "7", "8", " 7", "", None])
        row["page"] = rnd.choice(["NextSong"] * 6 + ["Cancellation Confirmation", "Home"])
        row["ts"] = None if rnd.random() < 0.05 else rnd.randrange(0, 5_000_000, 50_000)
        row.update(itemInSession=0, method="GET", status=200)
        rows.append(tuple(row[c] for c in LOG_COLUMNS))
    rows += rows[:20]
    return rows


def brute_force(rows):
    idx = {c: i for i, c in enumerate(LOG_COLUMNS)}
    kept = [r for r in rows if r[idx["page"]] in ("NextSong", "Cancellation Confirmation")]
    out = []
    for r in kept:
        user, ts = r[idx["userId"]], r[idx["ts"]]
        cancels = [c for c in kept if c[idx["userId"]] == user
                   and c[idx["page"]] == "Cancellation Confirmation"]
        if ts is None:
            period = len(cancels)
        else:
            period = sum(1 for c in cancels if c[idx["ts"]] is not None and c[idx["ts"]] >= ts)
        out.append((user, r[idx["page"]], ts, period))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket_ms", [100_000, 1_000_000])
def test_periods_match_brute_force(spark, seed, bucket_ms):
    rows = random_log(seed)
    df = spark.createDataFrame(rows, LOG_SCHEMA).repartition(3)
    got = sorted((tuple(r) for r in behaviour.listening_periods(df, bucket_ms=bucket_ms).collect()),
                 key=repr)
    assert got == brute_force(rows)


def test_period_window_is_not_partitioned_by_user_alone(spark):
    df = spark.createDataFrame(random_log(4), LOG_SCHEMA)
    plan = behaviour.listening_periods(df)._jdf.queryExecution().executedPlan().toString()
    assert "_bk" in plan
