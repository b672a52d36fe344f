"""Every job that has reference SQL returns the same rows as DuckDB running it.

Runs at sf0.01 and on the odd tables (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same, duckdb_rows, reference_names, reference_sql, spark_rows

PLAN_MODULES = ("profiling", "users", "accounts", "models", "feed", "streams", "scores", "journeys")
ORDERED = {"plays_by_hour"}


def find_job(name: str):
    for m in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"churnkit.plans.{m}")
        except ImportError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, data_dir, dataset, name):
    tables = os.path.join(data_dir, dataset)
    job = find_job(name)
    result = spark_rows(job(spark, tables))
    expected = duckdb_rows(tables, reference_sql(name))
    assert_same(result, expected, ordered=name in ORDERED)
