"""The operators on a small hand-made log with every trap spelled out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnkit.operators import behaviour, cleaning, features, profiling
from churnkit.spec import FEATURE_COLUMNS
from tests.golden import GOLDEN_USERS, golden_log


@pytest.fixture(scope="module")
def log(spark):
    return golden_log(spark)


def as_dict(df, key="userId"):
    return {r[key]: r for r in df.collect()}


def test_cleaning_drops_empty_and_null_ids(log):
    assert cleaning.clean_events(log).count() == 13
    assert cleaning.anonymous_events(log).count() == 1
    counts = {r["stage"]: r["n_users"] for r in profiling.distinct_users(log).collect()}
    assert counts == {"raw": 6, "clean": 4}


def test_unfilled_user_table(log):
    got = as_dict(features.user_features(log, fill=False))
    assert set(got) == set(GOLDEN_USERS)
    for user, expected in GOLDEN_USERS.items():
        row = got[user]
        assert (row["label"],) + tuple(row[c] for c in FEATURE_COLUMNS) == expected, user


def test_filled_user_table_replaces_nulls_with_zero(log):
    got = as_dict(features.user_features(log, fill=True))
    for user, expected in GOLDEN_USERS.items():
        filled = tuple(0 if v is None else v for v in expected)
        row = got[user]
        assert (row["label"],) + tuple(row[c] for c in FEATURE_COLUMNS) == filled


def test_gender_cube_and_index(log):
    cube = {(r["gender"], r["is_total"]): r["n_events"]
            for r in profiling.category_cube(cleaning.clean_events(log)).collect()}
    assert cube == {("M", False): 10, ("F", False): 3, (None, True): 13}
    index = {r["gender"]: r["gender_index"] for r in features.gender_index(cleaning.clean_events(log)).collect()}
    assert index == {"M": 0.0, "F": 1.0}


def test_plays_by_hour(log):
    hours = [r["hour"] for r in behaviour.plays_by_hour(cleaning.clean_events(log)).collect()]
    assert hours == [0, 1, 3, 5, 8, 9, 10, 23]


def test_cohort_means_are_taken_before_filling(log):
    means = as_dict(behaviour.cohort_means(features.user_features(log, fill=False)), "label")
    assert means[1]["mean_n_errors"] == 1.0
    assert means[0]["mean_n_errors"] is None
    assert means[1]["mean_avg_play_hour"] == 6.0
    assert means[0]["mean_avg_play_hour"] == 11.5


@pytest.mark.parametrize("bucket_ms", [1, 3_600_000, 86_400_000, 10 ** 13])
def test_periods_do_not_depend_on_bucket_width(log, bucket_ms):
    periods = behaviour.listening_periods(log, bucket_ms=bucket_ms)
    plays = behaviour.plays_per_period(periods)
    got = {(r["userId"], r["period"], r["n_plays"]) for r in plays.collect()}
    assert {g for g in got if g[0] in ("1", "2", "u4")} == {
        ("1", 1, 3), ("2", 0, 2), ("u4", 0, 1), ("u4", 1, 2)}
    avg = behaviour.avg_plays_per_period(plays).collect()[0]["avg_plays"]
    assert avg == pytest.approx(2.0)


def test_log_without_any_gender(spark, log):
    no_gender = log.withColumn("gender", F.lit(None).cast("string"))
    got = {r["userId"]: r["gender_dum"] for r in features.user_features(no_gender).collect()}
    assert set(got.values()) == {0.0}
    genders = {r["userId"]: (r["gender"], r["gender_dum"])
               for r in features.user_gender(cleaning.clean_events(no_gender)).collect()}
    assert set(genders.values()) == {(None, 0.0)}
