"""The churn pipeline can learn: on a variant of the sf0.1 log in which each
user's history stops at the first cancellation (so activity length carries
the label), the forest beats predicting that nobody churns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from churnkit.ml import evaluation, preparation, training
from churnkit.operators import cleaning, features


def test_forest_beats_the_majority_baseline(spark, data_dir):
    log = cleaning.clean_events(spark.read.parquet(os.path.join(data_dir, "sf0.1", "listen_events.parquet")))
    first_cancel = (log.where(F.col("page") == "Cancellation Confirmation")
                    .groupBy("userId").agg(F.min("ts").alias("_cut")))
    cut = (log.join(first_cancel, "userId", "left")
           .where(F.col("_cut").isNull() | (F.col("ts") <= F.col("_cut"))).drop("_cut"))
    users = preparation.stable_layout(preparation.split_users(features.user_features(cut)), 8).persist()
    train, test = users.where(F.col("split") == "train"), users.where(F.col("split") == "test")
    model = training.fit(train, training.random_forest(num_trees=20))
    forest = evaluation.classification_metrics(training.score(model, test)).collect()[0]["weighted_f1"]
    baseline = evaluation.majority_baseline(test).collect()[0]["weighted_f1"]
    users.unpersist()
    assert forest > baseline
