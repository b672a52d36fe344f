"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import os

import pytest

from churnkit.operators import behaviour, features, profiling
from churnkit.sources import read_events


def plan_text(df) -> str:
    """The final physical plan after adaptive execution has run."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    if "== Final Plan ==" in text:
        text = text.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    return text


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return read_events(spark, os.path.join(data_dir, "sf0.01"))


def test_user_table_is_one_scan_two_hash_aggregations_and_no_join(log):
    plan = plan_text(features.user_features(log))
    assert plan.count("FileScan parquet") == 1
    assert "SortAggregate" not in plan
    assert "Join" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "ReadSchema: struct<gender:string,page:string,sessionId:bigint,song:string,ts:bigint,userId:string>" in plan


def test_filters_and_columns_reach_the_scan(log):
    plan = plan_text(features.errors_per_user(log.where("userId IS NOT NULL AND userId <> ''")))
    assert "PushedFilters: [IsNotNull(userId), Not(EqualTo(userId,))]" in plan
    assert "ReadSchema: struct<page:string,userId:string>" in plan


def test_profile_is_one_scan(log):
    plan = plan_text(profiling.profile_columns(log))
    assert plan.count("FileScan parquet") == 1
    assert "SortAggregate" not in plan


def test_period_windows_are_partitioned_by_user_and_time_bucket(log):
    plan = plan_text(behaviour.listening_periods(log))
    assert "Window" in plan
    assert "hashpartitioning(_uk" in plan and "_bk" in plan
