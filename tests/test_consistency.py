"""Results that must agree with each other: the fused user table and its
parts, approximate and exact counts, and cross-validation bookkeeping."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnkit.ml import training
from churnkit.operators import cleaning, features
from churnkit.plans import accounts, models, profiling, users
from churnkit.sources import read_events
from churnkit.spec import FEATURE_COLUMNS
from tests.compare import as_multiset


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "odd")


def test_user_table_equals_its_parts_joined(spark, tables):
    log = read_events(spark, tables)
    clean = cleaning.clean_events(log)
    fused = {r["userId"]: r for r in features.user_features(log, fill=False).collect()}
    parts = [features.user_labels(clean), features.avg_play_hour(clean),
             features.user_gender(clean).drop("gender"), features.days_active(clean),
             features.sessions_per_user(clean), features.avg_songs_per_session(clean),
             features.errors_per_user(clean)]
    joined = parts[0]
    for p in parts[1:]:
        joined = joined.join(p, "userId", "left")
    for r in joined.collect():
        f = fused[r["userId"]]
        assert f["label"] == r["label"]
        for c in FEATURE_COLUMNS:
            assert f[c] == pytest.approx(r[c]) if r[c] is not None else f[c] is None, (r["userId"], c)
    assert len(fused) == joined.count()


def test_user_table_ignores_row_order_and_partitioning(spark, tables):
    log = read_events(spark, tables)
    a = sorted(features.user_features(log).collect())
    b = sorted(features.user_features(log.orderBy(F.rand(11)).repartition(7)).collect())
    assert a == b


def test_approximate_counts_are_close(spark, tables):
    exact = {r["stage"]: r["n_users"] for r in profiling.distinct_users(spark, tables).collect()}
    approx = {r["stage"]: r["n_users_est"] for r in profiling.approx_distinct_users(spark, tables).collect()}
    for stage in ("raw", "clean"):
        assert abs(approx[stage] - exact[stage]) <= 0.02 * exact[stage]
    exact_s = {r["userId"]: r["n_sessions"] for r in users.sessions_per_user(spark, tables).collect()}
    est = {r["userId"]: r["n_sessions_est"] for r in users.approx_sessions_per_user(spark, tables).collect()}
    assert set(est) == set(exact_s)
    close = sum(abs(est[u] - exact_s[u]) <= 0.05 * exact_s[u] for u in exact_s)
    assert close >= 0.95 * len(exact_s)
    assert min(est.values()) >= 1


def test_cross_validation_bookkeeping(spark, data_dir):
    td = os.path.join(data_dir, "sf0.01")
    cv = models.cross_validate_models(spark, td).collect()
    split = models.split_users(spark, td)
    n_train = split.where(F.col("split") == "train").count()
    for r in cv:
        assert r["n_fit_users"] + r["n_eval_users"] == n_train
        assert r["f1"] is None or 0.0 <= r["f1"] <= 1.0
    table = {r["model"]: r for r in models.train_churn_models(spark, td).collect()}
    assert sum(r["selected"] for r in table.values()) == 1
    for name in ("logistic", "random_forest", "gbt"):
        folds = [r["f1"] for r in cv if r["model"] == name]
        assert table[name]["cv_f1"] == pytest.approx(sum(folds) / len(folds))
        assert table[name]["n_train"] == n_train
    scores = models.score_user_churn(spark, td)
    assert scores.count() == split.count()
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_account_upsert_is_idempotent(spark, tables):
    first = sorted(accounts.latest_user_accounts(spark, tables).collect())
    second = sorted(accounts.latest_user_accounts(spark, tables).collect())
    assert first == second
    assert len({r["userId"] for r in first}) == len(first)


def test_generic_category_index_and_feature_join(spark, tables):
    log = read_events(spark, tables)
    clean = cleaning.clean_events(log)
    levels = {r["level"]: r["level_index"] for r in features.index_category(clean, "level").collect()}
    counts = {r["level"]: r["n"] for r in clean.groupBy("level").agg(F.count(F.lit(1)).alias("n")).collect()}
    non_null = sorted((v for v in counts if v is not None), key=lambda v: (-counts[v], v))
    assert [levels[v] for v in non_null] == [float(i) for i in range(len(non_null))]
    spine = features.user_spine(clean)
    joined = features.attach_features(spine, features.errors_per_user(clean), features.days_active(clean))
    assert joined.count() == spine.count()


def test_mllib_grid_search_agrees_with_fold_loop(spark, data_dir):
    td = os.path.join(data_dir, "sf0.01")
    table = {r["reg_param"]: r for r in models.tune_logistic_grid(spark, td).collect()}
    assert sum(r["best"] for r in table.values()) == 1
    data = models.model_users(spark, td)
    train = data.where(F.col("split") == "train")
    for reg in (0.0, 0.1):
        folds = training.cross_validate(train, lambda reg=reg: training.logistic(reg_param=reg))
        assert table[reg]["cv_f1"] == pytest.approx(training.mean_f1(folds))


def test_many_categories_give_the_same_features(spark, data_dir, monkeypatch):
    log = read_events(spark, os.path.join(data_dir, "odd"))
    few = as_multiset(features.user_features(log).collect())
    gender = as_multiset(features.user_gender(cleaning.clean_events(log)).collect())
    monkeypatch.setattr(features, "MAX_CATEGORIES", 1)
    assert as_multiset(features.user_features(log).collect()) == few
    assert as_multiset(features.user_gender(cleaning.clean_events(log)).collect()) == gender
