"""Moves between pages, silences, pseudonyms, joined tables and explanations against plain versions."""

from __future__ import annotations

import math
import os
import random
import shutil
import tempfile
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnkit.functions import is_clean_user
from churnkit.operators import features, journeys
from churnkit.plans import accounts, feed, models, privacy, streams, users
from churnkit.plans.workspace import dataset_dir, read_latest
from churnkit.spec import FEATURE_COLUMNS
from churnkit.streaming.silence import SilenceWatch
from tests.compare import as_multiset

CANCEL = "Cancellation Confirmation"


def test_page_effects_equal_a_long_walk_over_plain_paths(spark):
    draw = random.Random(2)
    # A log made up for the test: steps of up to two hours, so sessions cross many time buckets.
    log = [(u, s, ts * 1000, i, draw.choice(["Home", "Help", "NextSong", "Error", CANCEL] if draw.random() < 0.3 else ["Home", "NextSong"]))
           for u in "ab" for s in (None, 1, 2, 3) for i, ts in enumerate(sorted(draw.choices(range(0, 40_000, 100), k=12)))]
    paths = defaultdict(list)
    for u, s, ts, i, page in sorted(set(log), key=lambda r: (r[0], str(r[1]), r[2], r[3], r[4])):
        if CANCEL not in paths[u, s]:
            paths[u, s].append(page)
    steps = defaultdict(Counter)
    for p in paths.values():
        for a, b in zip(["start", *p], [*p, "end"], strict=True):
            if a != CANCEL:
                steps[a][b] += 1

    def chances(without=None):
        found = {p: 0.0 for p in steps} | {CANCEL: 1.0, "end": 0.0}
        for _ in range(3000):
            found |= {p: 0.0 if p == without else sum(n * found[q] for q, n in steps[p].items()) / sum(steps[p].values()) for p in steps}
        return found

    rows = spark.createDataFrame(log * 2, "userId string, sessionId long, ts long, itemInSession long, page string").repartition(5)
    got = {r.page: r for r in journeys.page_removal_effect(rows).collect()}
    whole = chances()
    assert whole["start"] == pytest.approx(sum(CANCEL in p for p in paths.values()) / len(paths))
    assert set(got) == set(steps) - {"start"}
    for page, r in got.items():
        assert r.n_visits == sum(steps[page].values())
        assert r.cancel_chance == pytest.approx(whole[page], abs=1e-6)
        assert r.removal_effect == pytest.approx(1 - chances(page)["start"] / whole["start"], abs=1e-6)
    assert [r.removal_effect for r in journeys.page_removal_effect(rows.where(F.col("page") == "Home")).collect()] == [None]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_joined_tables_keep_every_user_once(spark, data_dir, dataset):
    tables = os.path.join(data_dir, dataset)
    rows = {r.userId: r for r in users.attach_features(spark, tables).collect()}
    labels = {r.userId: r.label for r in users.user_labels(spark, tables).collect()}
    seen = {r.userId: (r.n_events, r.last_ts) for r in streams.stream_user_activity(spark, tables).collect()}
    newest = {}
    for r in spark.read.parquet(os.path.join(tables, "churn_scores.parquet")).orderBy("run_at", "score_id").collect():
        if r.probability is not None and 0 <= r.probability <= 1:
            newest[r.userId] = (r.run_at, r.probability)
    assert {u: r.label for u, r in rows.items()} == labels
    for u, r in rows.items():
        assert (r.n_feed_events, r.last_feed_ts) == seen.get(u, (None, None))
        assert (r.run_at, r.probability) == newest.get(u, (None, None))


def test_each_silence_is_alerted_once_over_several_batches(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="churnkit-silence-")
    whole = os.path.join(data_dir, "sf0.01")
    lines = pq.read_table(os.path.join(whole, "listen_lines.parquet")).sort_by("received")
    third = len(lines) // 3
    for i in range(3):
        pq.write_table(lines.slice(i * third, third if i < 2 else None), os.path.join(folder, f"listen_lines-{i}.parquet"))
        streams.stream_silent_users(spark, folder)
    again = streams.stream_silent_users(spark, folder)
    assert as_multiset(again.collect()) == as_multiset(streams.stream_silent_users(spark, whole).collect())
    watch = SilenceWatch(dataset_dir(spark, folder, "streams", "silent_users"))
    alerts = [(r.userId, r.last_ts) for r in watch.alerts(spark).collect()]
    assert len(alerts) == len(set(alerts)) and {(r.userId, r.last_ts) for r in again.collect()} <= set(alerts)
    last = watch.alerts(spark).agg(F.max("batch_id")).first()[0]
    watch(spark.read.parquet(os.path.join(folder, "listen_lines-2.parquet")), last)  # the last batch once more
    assert sorted((r.userId, r.last_ts) for r in watch.alerts(spark).collect()) == sorted(alerts)


def test_the_pseudonymous_log_gives_the_same_features(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    log, copy = users.read_events(spark, tables), privacy.pseudonymous_log(spark, tables)
    assert not set(copy.columns) & set(privacy.PERSONAL_COLUMNS)
    assert as_multiset(features.user_features(copy).drop("userId").collect()) == as_multiset(features.user_features(log).drop("userId").collect())
    assert copy.where(~is_clean_user("userId")).count() == log.where(~is_clean_user("userId")).count()
    known = {r.userId for r in log.select("userId").distinct().collect()}
    names = {r.userId for r in privacy.pseudonymous_log(spark, tables).select("userId").distinct().collect()}
    assert len(names) == len(known) and names & known <= {None, ""}
    shared = read_latest(spark, tables, "pseudonymous_churn_scores").select("userId").distinct()
    original = accounts.read_accounts(spark, tables).sparkSession.read.parquet(os.path.join(tables, "churn_scores.parquet"))
    assert shared.where(F.col("userId").isin(*[n for n in names if n])).count() == original.where(F.col("userId").isin(*[n for n in known if n])).select("userId").distinct().count()


def test_effects_are_means_over_all_orders(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows = defaultdict(dict)
    for r in models.explain_user_scores(spark, tables).collect():
        rows[r.userId][r.feature] = r
    scores = {r.userId: r.probability for r in models.score_user_churn(spark, tables).collect()}
    assert {u: r["n_errors"].probability for u, r in rows.items()} == pytest.approx(scores)
    for r in rows.values():
        assert math.fsum(x.effect for x in r.values()) == pytest.approx(r["n_errors"].probability - r["n_errors"].base_probability, abs=1e-6)
    # One user, every order.
    split = models.preparation.split_users(features.user_features(users.read_events(spark, tables)))
    usual = split.where("split = 'train'").agg(*(F.avg(c).alias(c) for c in FEATURE_COLUMNS)).first().asDict()
    user = sorted(rows)[0]
    own = {c: rows[user][c].value for c in FEATURE_COLUMNS}
    mixes = [tuple(own[c] if m >> i & 1 else usual[c] for i, c in enumerate(FEATURE_COLUMNS)) for m in range(64)]
    mixed = spark.createDataFrame([(str(m), 0, *x) for m, x in enumerate(mixes)], ["userId", "label", *FEATURE_COLUMNS])
    p = {int(r.userId): r.probability for r in models.training.score(models.load_model(spark, tables, "selected"), mixed).collect()}
    effects = dict.fromkeys(FEATURE_COLUMNS, 0.0)
    for order in permutations(range(6)):
        m = 0
        for i in order:
            effects[FEATURE_COLUMNS[i]] += (p[m | 1 << i] - p[m]) / 720
            m |= 1 << i
    assert {c: rows[user][c].effect for c in FEATURE_COLUMNS} == pytest.approx(effects, abs=1e-9)


def test_events_that_the_log_took_in_are_not_repeated(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="churnkit-merge-")
    for t in ("listen_events", "listen_lines"):
        shutil.copyfile(os.path.join(data_dir, "sf0.001", f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    merged = feed.merge_feed_into_log(spark, folder).toArrow()
    first = as_multiset(map(tuple, (r.values() for r in merged.to_pylist())))
    path = os.path.join(folder, "listen_events.parquet")
    pq.write_table(merged, path)
    spark.catalog.refreshByPath(path)
    assert as_multiset(feed.merge_feed_into_log(spark, folder).collect()) == first
    assert as_multiset(feed.refresh_user_features(spark, folder).collect()) == as_multiset(features.user_features(users.read_events(spark, folder)).collect())
