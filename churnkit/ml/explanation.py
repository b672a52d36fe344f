"""Why a user's churn probability is high or low: each feature's part in it."""

from __future__ import annotations

from collections.abc import Sequence
from math import factorial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.ml.training import churn_probability
from churnkit.spec import FEATURE_COLUMNS


def explain_scores(model: PipelineModel, users: DataFrame, usual: dict[str, float], columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """``userId, feature, value, effect, probability, base_probability``, one row per user and feature.

    The features change from their ``usual`` to the user's own values one after
    another; ``effect`` is the mean change in probability that a feature makes
    over all orders (its Shapley value), so a user's effects add up to
    ``probability - base_probability``.  The model scores each user once for
    every subset of own values, not for every order.
    """
    n = len(columns)
    subsets = users.select("userId", *columns, F.explode(F.sequence(F.lit(0), F.lit(2**n - 1))).alias("own"))
    mixed = subsets.select("userId", "own", *(F.when(F.col("own").bitwiseAND(F.lit(1 << i)) != 0, F.col(c)).otherwise(F.lit(float(usual[c]))).alias(c) for i, c in enumerate(columns)))
    scored = model.transform(mixed).select("userId", "own", churn_probability().alias("p"))

    def effect(i: int):
        size, has = F.bit_count("own"), F.col("own").bitwiseAND(F.lit(1 << i)) != 0
        share = F.array(*(F.lit(factorial(k) * factorial(n - 1 - k) / factorial(n)) for k in range(n)))
        return F.sum(F.when(has, F.get(share, size - 1)).otherwise(-F.get(share, size)) * F.col("p"))

    effects = scored.groupBy("userId").agg(
        *(effect(i).alias(f"_{c}") for i, c in enumerate(columns)),
        F.max(F.when(F.col("own") == 2**n - 1, F.col("p"))).alias("probability"), F.max(F.when(F.col("own") == 0, F.col("p"))).alias("base_probability"))
    rows = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), F.col(f"_{c}").alias("effect")) for c in columns))
    return users.select("userId", *columns).join(effects, "userId").select("userId", F.inline(rows), "probability", "base_probability")
