"""Evaluation of churn predictions, computed from label x prediction counts.

All metrics come from one small aggregation over ``(label, prediction)``, so
scoring millions of users costs one pass and no driver-side collection of
predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _safe(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_counts(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group: n, and the four cells n_ij (label i, prediction j) for a binary task."""
    by = by or []
    lab = F.col("label").cast("int")
    p = F.col("prediction")
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((lab == 0) & (p == 0.0)).alias("n00"),
        F.count_if((lab == 0) & (p == 1.0)).alias("n01"),
        F.count_if((lab == 1) & (p == 0.0)).alias("n10"),
        F.count_if((lab == 1) & (p == 1.0)).alias("n11"),
    )


def metrics_from_counts(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Accuracy, support-weighted precision/recall/F1 and per-class F1.

    A precision, recall or F1 that is undefined (0/0) counts as 0.  Weighted
    metrics are NULL when there are no rows.
    """
    by = by or []
    n00, n01, n10, n11, n = (F.col(c) for c in ("n00", "n01", "n10", "n11", "n"))
    n0, n1 = n00 + n01, n10 + n11
    p0, r0 = _safe(n00, n00 + n10), _safe(n00, n0)
    p1, r1 = _safe(n11, n11 + n01), _safe(n11, n1)
    f0, f1 = _safe(2 * p0 * r0, p0 + r0), _safe(2 * p1 * r1, p1 + r1)

    def weighted(a: Column, b: Column) -> Column:
        return F.when(n > 0, (n0 * a + n1 * b) / n)

    return counts.select(
        *by, n.cast("bigint").alias("n_test"),
        F.when(n > 0, (n00 + n11) / n).alias("accuracy"),
        weighted(p0, p1).alias("weighted_precision"),
        weighted(r0, r1).alias("weighted_recall"),
        weighted(f0, f1).alias("weighted_f1"),
        F.when(n > 0, f1).alias("f1_churn"),
        F.when(n > 0, f0).alias("f1_retained"),
    )


def classification_metrics(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    return metrics_from_counts(confusion_counts(pred, by), by)


def weighted_f1(pred: DataFrame) -> float | None:
    """Support-weighted F1 over both classes of one prediction set (a single number)."""
    row = classification_metrics(pred).collect()[0]
    return row["weighted_f1"]


def confusion_matrix(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Label rows (0 and 1 always present) x fixed zero-filled columns pred_0, pred_1."""
    by = by or []
    counts = confusion_counts(pred, by)
    rows = F.explode(F.array(
        F.struct(F.lit(0).alias("label"), (F.col("n00") + F.col("n01")).alias("n_users"),
                 F.col("n00").alias("pred_0"), F.col("n01").alias("pred_1")),
        F.struct(F.lit(1).alias("label"), (F.col("n10") + F.col("n11")).alias("n_users"),
                 F.col("n10").alias("pred_0"), F.col("n11").alias("pred_1"))))
    return counts.select(*by, rows.alias("x")).select(
        *by, "x.label", *[F.col(f"x.{c}").cast("bigint").alias(c) for c in ("n_users", "pred_0", "pred_1")])


def majority_baseline(test_labels: DataFrame) -> DataFrame:
    """Scores of predicting 'nobody churns' for every test user.

    Class 0 then has precision n0 / n and recall 1, class 1 has F1 0, so the
    weighted F1 is (n0 / n) * 2 * n0 / (n0 + n).  All scores are NULL without users.
    """
    counts = test_labels.agg(F.count(F.lit(1)).alias("n"),
                             F.count_if(F.col("label") == 1).alias("n1"))
    n, n1 = F.col("n"), F.col("n1")
    n0 = n - n1
    return counts.select(
        n.cast("bigint").alias("n_test"), n1.cast("bigint").alias("n_churned"),
        F.when(n > 0, n0 / n).alias("accuracy"),
        F.when(n > 0, (n0 / n) * 2 * n0 / (n0 + n)).alias("weighted_f1"))
