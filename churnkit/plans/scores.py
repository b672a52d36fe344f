"""Monitoring of past scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import scores
from churnkit.sources import read_events, read_table


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring run, the distribution of churn probabilities and its shift from the run before."""
    return scores.score_drift(read_table(spark, tables_dir, "churn_scores"))


def backtest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring run, who cancelled within 14 days and how well the scores ranked them."""
    return scores.backtest_scores(read_table(spark, tables_dir, "churn_scores"), read_events(spark, tables_dir))
