"""Model preparation, training and evaluation laws on the sf0.01 tables and on
small hand-made inputs."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from churnkit.ml import evaluation, preparation, training
from churnkit.operators import features
from churnkit.plans import models
from churnkit.sources import read_events
from churnkit.spec import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def users(spark, tables):
    return features.user_features(read_events(spark, tables)).persist()


def test_split_is_stable_disjoint_and_complete(spark, users):
    a = preparation.split_users(users).select("userId", "split", "fold")
    b = preparation.split_users(users.repartition(5).orderBy(F.rand(7))).select("userId", "split", "fold")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == users.count()
    assert {r["split"] for r in a.collect()} <= {"train", "test"}


def test_scaling_uses_train_min_max_and_does_not_clip(spark):
    df = spark.createDataFrame(
        [("a", 0, 0.0, 5.0, "train"), ("b", 0, 10.0, 5.0, "train"), ("c", 1, 20.0, 5.0, "test")],
        "userId string, label int, x double, y double, split string")
    out = {r["userId"]: r["scaled"] for r in preparation.scale_features(df, ("x", "y")).collect()}
    assert out["c"] == [2.0, 0.5]
    assert out["a"] == [0.0, 0.5]


def test_metrics_match_formula_and_mllib(spark):
    rows = [(0, 0.0)] * 8 + [(1, 0.0)] * 2
    pred = spark.createDataFrame(rows, "label int, prediction double")
    m = evaluation.classification_metrics(pred).collect()[0]
    assert m["weighted_f1"] == pytest.approx(0.711111, abs=1e-6)
    assert m["f1_churn"] == 0.0
    cm = {r["label"]: (r["n_users"], r["pred_0"], r["pred_1"])
          for r in evaluation.confusion_matrix(pred).collect()}
    assert cm == {0: (8, 8, 0), 1: (2, 2, 0)}
    base = evaluation.majority_baseline(pred.select("label")).collect()[0]
    assert base["weighted_f1"] == pytest.approx(0.711111, abs=1e-6)
    mixed = spark.createDataFrame([(0, 0.0), (0, 1.0), (1, 1.0), (1, 1.0), (1, 0.0), (0, 0.0)],
                                  "label int, prediction double")
    ours = evaluation.classification_metrics(mixed).collect()[0]["weighted_f1"]
    mllib = MulticlassClassificationEvaluator(metricName="f1").evaluate(
        mixed.withColumn("label", F.col("label").cast("double")))
    assert ours == pytest.approx(mllib)


def test_naive_bayes_matches_its_formula(spark, users):
    data = preparation.split_users(users)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = training.fit(train, training.naive_bayes(), scale=False)
    got = {r["userId"]: r["probability"] for r in training.score(model, test).collect()}
    tr = train.collect()
    n = len(tr)
    prior, theta = {}, {}
    for c in (0, 1):
        rows = [r for r in tr if r["label"] == c]
        prior[c] = (len(rows) + 1) / (n + 2)
        sums = [sum(float(r[f]) for r in rows) for f in FEATURE_COLUMNS]
        theta[c] = [(s + 1) / (sum(sums) + 6) for s in sums]
    for r in test.collect():
        score = {c: math.log(prior[c]) + sum(float(r[f]) * math.log(theta[c][j])
                                             for j, f in enumerate(FEATURE_COLUMNS)) for c in (0, 1)}
        m = max(score.values())
        p1 = math.exp(score[1] - m) / (math.exp(score[0] - m) + math.exp(score[1] - m))
        assert got[r["userId"]] == pytest.approx(p1, rel=1e-6, abs=1e-9)


def test_seeded_forest_is_repeatable_whatever_the_input_order(spark, users):
    data = preparation.stable_layout(preparation.split_users(users), 4)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    m1 = training.fit(train, training.random_forest(num_trees=10))
    shuffled = preparation.stable_layout(
        preparation.split_users(users).orderBy(F.rand(3)).repartition(3), 4)
    m2 = training.fit(shuffled.where(F.col("split") == "train"), training.random_forest(num_trees=10))
    s1 = sorted(training.score(m1, test).collect())
    s2 = sorted(training.score(m2, test).collect())
    assert all(0.0 <= r["probability"] <= 1.0 for r in s1)
    assert all((r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in s1)
    imp = training.feature_importance(m1)
    assert sum(i for _, i, _ in imp) == pytest.approx(1.0)
    assert sorted(r for _, _, r in imp) == list(range(1, 7))
    assert s1 == s2


def test_segments_follow_the_k_means_law(spark, tables):
    seg = {r["userId"]: r["segment"] for r in models.segment_users(spark, tables).collect()}
    users = features.user_features(read_events(spark, tables))
    scaled = {r["userId"]: r["scaled"] for r in preparation.scale_features(preparation.split_users(users)).collect()}
    centers = {}
    for s in set(seg.values()):
        pts = [scaled[u] for u, g in seg.items() if g == s]
        centers[s] = [sum(c) / len(pts) for c in zip(*pts)]
    assert len(centers) == 4
    for u, s in seg.items():
        d = {k: sum((a - b) ** 2 for a, b in zip(scaled[u], c)) for k, c in centers.items()}
        assert d[s] <= min(d.values()) + 1e-4


def test_a_model_fitted_on_users_who_all_stayed_gives_probability_zero(spark):
    from churnkit.ml import training
    from churnkit.spec import FEATURE_COLUMNS

    rows = [(str(i), 0, *([float(i + k) for k in range(len(FEATURE_COLUMNS))])) for i in range(20)]
    users = spark.createDataFrame(rows, ["userId", "label", *FEATURE_COLUMNS])
    for make in (training.random_forest, training.logistic):
        scored = training.score(training.fit(users, make()), users).collect()
        assert {(r.probability < 0.5, r.prediction) for r in scored} == {(True, 0.0)}
