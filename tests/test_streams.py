"""Streaming jobs fed in several files and micro-batches, stopped and
restarted, end with the same tables as the batch definitions."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from churnkit.ml import training
from churnkit.plans import streams
from churnkit.plans.models import load_model
from tests.compare import as_multiset, duckdb_rows, reference_sql


@pytest.fixture()
def split_dataset(data_dir):
    """A copy of sf0.01 whose feed is cut into four files in received order.

    Returns the folder and a function that lands the remaining files.
    """
    src = os.path.join(data_dir, "sf0.01")
    folder = tempfile.mkdtemp(prefix="churnkit-stream-")
    shutil.copy(os.path.join(src, "listen_events.parquet"), folder)
    lines = pq.read_table(os.path.join(src, "listen_lines.parquet")).sort_by(
        [("received", "ascending"), ("line_id", "ascending")])
    n = lines.num_rows
    parts = [lines.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    pq.write_table(parts[0], os.path.join(folder, "listen_lines_part0.parquet"))
    pq.write_table(parts[1], os.path.join(folder, "listen_lines_part1.parquet"))

    def land_rest():
        pq.write_table(parts[2], os.path.join(folder, "listen_lines_part2.parquet"))
        pq.write_table(parts[3], os.path.join(folder, "listen_lines_part3.parquet"))
    return src, folder, land_rest


def expected(src, name):
    return as_multiset(duckdb_rows(src, reference_sql(name))[1])


def test_stream_quarantine_holds_each_invalid_line_once(spark, split_dataset):
    src, folder, land_rest = split_dataset
    streams.stream_ingest_quarantine(spark, folder, max_files_per_trigger=1).collect()
    land_rest()
    q = streams.stream_ingest_quarantine(spark, folder, max_files_per_trigger=2)
    ids = [r["line_id"] for r in q.collect()]
    assert len(ids) == len(set(ids))
    valid = {r[0] for r in duckdb_rows(src, reference_sql("ingest_listen_lines"))[1]}
    all_ids = {r[0] for r in duckdb_rows(src, "SELECT line_id FROM listen_lines")[1]}
    assert set(ids) == all_ids - valid


def test_stream_scores_equal_batch_scoring_of_final_features(spark, split_dataset):
    src, folder, land_rest = split_dataset
    land_rest()
    scores = streams.stream_score_users(spark, folder, max_files_per_trigger=2)
    model = load_model(spark, folder, "selected")
    final = streams.stream_user_features(spark, folder)
    direct = training.score(model, final)
    assert as_multiset(scores.collect()) == as_multiset(direct.collect())
