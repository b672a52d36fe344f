"""The feed in one file, several files or a folder; lines that are almost one JSON object; attempts that stopped half-way.

The lines are made up for the tests.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from churnkit.functions import on_page
from churnkit.operators import cleaning, features
from churnkit.operators.feed import parse_lines
from churnkit.plans import feed, streams
from churnkit.sources import read_events, read_feed_lines
from churnkit.streaming.sinks import ChangelogSink, read_changelog

GOOD = '{"userId":"1","ts":5,"page":"Home"}'


@pytest.mark.parametrize("line, valid", [
    (GOOD, True), (GOOD + "\r", True), ("\t" + GOOD + "\n", True), ("  " + GOOD, True),
    (GOOD + GOOD, False), (GOOD + " junk}", False), (GOOD + "}", False), (GOOD + "," + GOOD, False), (GOOD + "],[" + GOOD, False),
    ("[" + GOOD + "]", False), (GOOD[:-1], False), ("", False), ("null", False), ('"{}"', False), ("<html>{}</html>", False)])
def test_a_line_is_valid_if_it_is_exactly_one_object(spark, line, valid):
    row = parse_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert row.reason == (None if valid else "unparseable")


def test_batch_and_stream_read_the_same_lines_however_the_feed_is_stored(spark, data_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "listen_lines.parquet"))
    lines.repartition(3).write.parquet(str(tmp_path / "folder" / "listen_lines.parquet"))
    for part in (0, 1):
        lines.where(f"line_id % 2 = {part}").write.parquet(str(tmp_path / "several" / f"listen_lines_{part}.parquet"))
    expected = feed.ingest_listen_lines(spark, os.path.join(data_dir, "sf0.001")).count()
    for kind in ("folder", "several"):
        tables = str(tmp_path / kind)
        assert read_feed_lines(spark, tables).count() == lines.count()
        assert feed.ingest_listen_lines(spark, tables).count() == expected
        assert streams.stream_ingest_listen_lines(spark, tables).count() == expected
    for job in (read_feed_lines, streams.stream_ingest_listen_lines):
        with pytest.raises(AnalysisException):
            job(spark, str(tmp_path / "none"))


def test_an_attempt_without_registration_is_not_read(spark, tmp_path):
    path, rows = str(tmp_path / "changes"), spark.createDataFrame([(1,), (2,)], "n long")
    rows.limit(1).selectExpr("n", "0L as batch_id", "'0' as attempt").write.parquet(path)
    assert read_changelog(spark, path, rows.schema).count() == 0
    ChangelogSink(path)(rows, 0)
    assert read_changelog(spark, path, rows.schema).count() == 2
    assert read_changelog(spark, str(tmp_path / uuid.uuid4().hex), rows.schema).count() == 0


def test_page_filters_reach_the_scan(spark, data_dir):
    log = read_events(spark, os.path.join(data_dir, "sf0.01"))
    for job in (features.churned_users, cleaning.churn_events, cleaning.downgrade_events, features.avg_play_hour, lambda e: e.where(on_page("page", "Help"))):
        plan = job(log)._jdf.queryExecution().executedPlan().toString()
        assert "EqualTo(page," in plan.split("PushedFilters:", 1)[1].split("]")[0]
