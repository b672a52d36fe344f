"""Payment-level transitions against a brute-force walk over each user's events."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from churnkit.operators import behaviour
from churnkit.spec import LOG_COLUMNS, LOG_SCHEMA


def brute_force(rows):
    by_user = defaultdict(list)
    for r in rows:
        if r["ts"] is not None and r["level"] is not None:
            by_user[r["userId"]].append((r["ts"], r["level"]))
    out = {}
    for user, evs in by_user.items():
        evs.sort()
        levels = [lv for _, lv in evs]
        ups = sum(a == "free" and b == "paid" for a, b in zip(levels, levels[1:]))
        downs = sum(a == "paid" and b == "free" for a, b in zip(levels, levels[1:]))
        out[user] = (ups, downs, levels[0], levels[-1])
    return out


@pytest.mark.parametrize("seed", [5, 6])
@pytest.mark.parametrize("bucket_ms", [1, 250_000, 10 ** 12])
def test_transitions_match_brute_force(spark, seed, bucket_ms):
    rnd = random.Random(seed)
    rows = []
    for _ in range(300):
        row = dict.fromkeys(LOG_COLUMNS)
        row.update(userId=rnd.choice(["1", "1", "1", "2", "3"]),
                   ts=None if rnd.random() < 0.05 else rnd.randrange(0, 3_000_000, 10_000),
                   level=rnd.choice(["free", "paid", "paid", None]),
                   page="Home", itemInSession=0, method="GET", status=200)
        rows.append(row)
    df = spark.createDataFrame([tuple(r[c] for c in LOG_COLUMNS) for r in rows], LOG_SCHEMA)
    got = {r["userId"]: (r["n_upgrades"], r["n_downgrades"], r["first_level"], r["last_level"])
           for r in behaviour.level_transitions(df, bucket_ms=bucket_ms).collect()}
    assert got == brute_force(rows)
