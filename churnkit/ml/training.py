"""Churn classifiers, their pipelines, cross-validation and scoring.

Each model is a ``Pipeline`` of assembler, min-max scaler and classifier, so
the scaler is refit on exactly the rows a classifier is fit on (each fold,
each refit).  Every estimator gets a fixed seed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.ml.evaluation import classification_metrics
from churnkit.ml.preparation import assembler, scaler
from churnkit.spec import FEATURE_COLUMNS

SEED = 42


def logistic(reg_param: float = 0.0, max_iter: int = 10) -> LogisticRegression:
    """Logistic regression with intercept; 10 iterations and no penalty by default."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                              regParam=reg_param, elasticNetParam=0.0, fitIntercept=True)


def random_forest(max_bins: int = 32, num_trees: int = 50) -> RandomForestClassifier:
    """50 trees of depth 5, Gini, bootstrap samples, sqrt of the features per split."""
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                  maxDepth=5, maxBins=max_bins, impurity="gini",
                                  featureSubsetStrategy="auto", bootstrap=True, seed=SEED)


def gbt() -> GBTClassifier:
    """Gradient-boosted trees: logistic loss, 20 rounds, depth 5, step 0.1, no subsampling."""
    return GBTClassifier(featuresCol="features", labelCol="label", lossType="logistic",
                         maxIter=20, maxDepth=5, stepSize=0.1, maxBins=32,
                         subsamplingRate=1.0, seed=SEED)


def naive_bayes() -> NaiveBayes:
    """Multinomial naive Bayes with smoothing 1, on unscaled non-negative features."""
    return NaiveBayes(featuresCol="features_vec", labelCol="label", modelType="multinomial",
                      smoothing=1.0)


# The three compared churn models, in tie-break order.
MODELS: dict[str, Callable[[], object]] = {
    "logistic": logistic,
    "random_forest": random_forest,
    "gbt": gbt,
}


def build_pipeline(classifier, columns: Sequence[str] = FEATURE_COLUMNS,
                   scale: bool = True) -> Pipeline:
    """Assembler, optional min-max scaler, classifier."""
    stages = [assembler(columns)]
    if scale:
        stages.append(scaler())
    stages.append(classifier)
    return Pipeline(stages=stages)


def fit(train: DataFrame, classifier, scale: bool = True) -> PipelineModel:
    return build_pipeline(classifier, scale=scale).fit(train)


def churn_probability() -> Column:
    """Probability of churn in [0, 1] of rows that a model has transformed.

    A model fitted on users who all stayed knows one class only and gives 0.
    """
    return F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))


def score(model: PipelineModel, users: DataFrame) -> DataFrame:
    """``userId, label, probability, prediction``; prediction is 1.0 exactly when the probability exceeds 0.5."""
    scored = model.transform(users)
    prob = churn_probability()
    return scored.select("userId", F.col("label").cast("int"), prob.alias("probability"),
                         F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"))


@dataclass
class FoldResult:
    fold: int
    n_fit_users: int
    n_eval_users: int
    f1: float | None


def cross_validate(train: DataFrame, make_classifier: Callable[[], object],
                   folds: Sequence[int] = (0, 1, 2), scale: bool = True) -> list[FoldResult]:
    """Fit on the other folds, score weighted F1 on each fold.

    ``train`` must carry a ``fold`` column.  The loop is over folds only; each
    fit and evaluation is a distributed Spark job.
    """
    results = []
    for f in folds:
        fit_rows = train.where(F.col("fold") != f)
        eval_rows = train.where(F.col("fold") == f)
        model = fit(fit_rows, make_classifier(), scale)
        m = classification_metrics(score(model, eval_rows)).collect()[0]
        n_fit = fit_rows.count()
        results.append(FoldResult(f, n_fit, m["n_test"], m["weighted_f1"]))
    return results


def grid_search(train: DataFrame, classifier, grid: list, parallelism: int = 1,
                scale: bool = True):
    """MLlib cross-validation over a parameter grid on weighted F1.

    Folds come from the ``fold`` column (stable per user), the pipeline
    (assembler, scaler, classifier) is refit on each fold's training part, and
    the best candidate (the first of equals) is refit on all of ``train``.
    Returns the ``CrossValidatorModel``; ``avgMetrics`` holds each
    candidate's mean fold F1 in grid order.
    """
    cv = CrossValidator(estimator=build_pipeline(classifier, scale=scale),
                        estimatorParamMaps=grid,
                        evaluator=MulticlassClassificationEvaluator(metricName="f1"),
                        foldCol="fold", parallelism=parallelism, seed=SEED)
    return cv.fit(train.withColumn("label", F.col("label").cast("double")))


def mean_f1(results: Sequence[FoldResult]) -> float | None:
    scores = [r.f1 for r in results if r.f1 is not None]
    return sum(scores) / len(scores) if scores else None


def feature_importance(model: PipelineModel, columns: Sequence[str] = FEATURE_COLUMNS):
    """``(feature, importance, rank)`` rows from a fitted tree-ensemble pipeline.

    Importances are the ensemble's normalised impurity decreases; rank 1 is the
    largest, ties by feature order.
    """
    imp = model.stages[-1].featureImportances.toArray().tolist()
    order = sorted(range(len(columns)), key=lambda i: (-imp[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(columns[i], float(imp[i]), rank[i]) for i in range(len(columns))]
