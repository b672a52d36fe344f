"""Profiling jobs over the event log: what the raw data looks like before and
after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import cleaning, profiling
from churnkit.plans.workspace import write_table
from churnkit.sources import read_events


def preview_listen_events(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` log rows ordered by ts, then every other column (NULLs last)."""
    return profiling.preview(read_events(spark, tables_dir), n)


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column position, name, SQL type and non-NULL count of the event log."""
    return profiling.schema_profile(read_events(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of length and ts, raw and clean."""
    return profiling.numeric_summary(read_events(spark, tables_dir))


def event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of events before and after cleaning."""
    return profiling.event_count(read_events(spark, tables_dir))


def value_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of page, gender, auth, level, method and status with counts."""
    return profiling.value_domains(read_events(spark, tables_dir))


def anonymous_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with an empty user id."""
    return cleaning.anonymous_events(read_events(spark, tables_dir))


def anonymous_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pages touched by events with an empty user id."""
    return cleaning.anonymous_events(read_events(spark, tables_dir)).select("page").distinct()


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct user ids before and after cleaning."""
    return profiling.distinct_users(read_events(spark, tables_dir))


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct user ids before and after cleaning (HyperLogLog++)."""
    return profiling.approx_distinct_users(read_events(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NaN, NULL and empty-string counts per column of the raw log."""
    return profiling.missing_values(read_events(spark, tables_dir))


def numeric_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact global sums of the clean log's numeric columns and the cancellation count."""
    return profiling.numeric_totals(cleaning.clean_events(read_events(spark, tables_dir)))


def gender_event_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean event counts per gender plus a total row."""
    cube = profiling.category_cube(cleaning.clean_events(read_events(spark, tables_dir)), "gender")
    return cube.select("gender", "is_total", F.col("n_events").cast("bigint"))


def profile_listen_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage and column: type, rows, NULLs, NaN, empty strings, exact distinct values.

    Written as the profile table.
    """
    profile = profiling.profile_columns(read_events(spark, tables_dir))
    return write_table(spark, tables_dir, "profile_listen_events", profile)
