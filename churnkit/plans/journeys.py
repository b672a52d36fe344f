"""Jobs on what users go through before they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import cleaning, journeys
from churnkit.sources import read_events


def churn_path_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations that follow trouble with the service and then second thoughts within a week."""
    return journeys.churn_paths(cleaning.clean_events(read_events(spark, tables_dir)))


def survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of accounts not yet cancelled at each age in days."""
    return journeys.survival_curve(cleaning.clean_events(read_events(spark, tables_dir)))


def page_removal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages by their part in cancellations."""
    return journeys.page_removal_effect(cleaning.clean_events(read_events(spark, tables_dir)))
