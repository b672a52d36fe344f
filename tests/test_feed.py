"""Feed parsing against a plain-Python reading of each line, and the
exactly-once merge and feature upsert."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnkit.operators import feed as feed_ops
from churnkit.operators import features
from churnkit.plans import feed
from churnkit.plans.workspace import all_runs, log_version
from churnkit.spec import LOG_FIELDS
from tests.compare import as_multiset

KINDS = {"string": str, "bigint": int, "double": (int, float)}


def python_reason(line: str):
    """The validity rules written out directly with the standard JSON parser."""
    try:
        obj = json.loads(line)
    except (ValueError, TypeError):
        return "unparseable"
    if not isinstance(obj, dict):
        return "unparseable"
    for name, dtype in LOG_FIELDS:
        v = obj.get(name)
        if v is None:
            continue
        kind = dtype.simpleString()
        if isinstance(v, bool) or not isinstance(v, KINDS[kind]):
            return "wrong_type"
        if kind == "bigint" and not -2 ** 63 <= v < 2 ** 63:
            return "wrong_type"
    if any(obj.get(n) is None for n in ("userId", "ts", "page")):
        return "missing_field"
    return None


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_reasons_match_plain_python(spark, data_dir, dataset):
    lines = spark.read.parquet(os.path.join(data_dir, dataset, "listen_lines.parquet"))
    got = {r["line_id"]: r["reason"] for r in feed_ops.parse_lines(lines).select("line_id", "reason").collect()}
    expected = {r["line_id"]: python_reason(r["line"]) for r in lines.select("line_id", "line").collect()}
    assert got == expected


def test_made_up_lines(spark):
    # Lines made up for the test: each exercises one rule.
    good = {"userId": "9", "ts": 5, "page": "NextSong", "length": 1, "song": "Fjørd"}
    lines = [
        (1, json.dumps(good)),
        (2, json.dumps(good, ensure_ascii=False)),
        (3, json.dumps(dict(good, ts="5"))),
        (4, json.dumps(dict(good, ts=5.0))),
        (5, json.dumps(dict(good, length=2.5, extra={"a": 1}))),
        (6, json.dumps({k: v for k, v in good.items() if k != "page"})),
        (7, json.dumps(dict(good, userId=None))),
        (8, json.dumps(dict(good, userId=""))),
        (9, "[" + json.dumps(good) + "]"),
        (10, json.dumps(good)[:20]),
        (11, ""),
        (12, "<html><body>502</body></html>"),
        (13, json.dumps(dict(good, sessionId="s-1", page=None))),
        (14, json.dumps(dict(good, UserId="x"))),
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    out = {r["line_id"]: r for r in feed_ops.parse_lines(df).collect()}
    assert {k: r["reason"] for k, r in out.items()} == {
        1: None, 2: None, 3: "wrong_type", 4: "wrong_type", 5: None, 6: "missing_field",
        7: "missing_field", 8: None, 9: "unparseable", 10: "unparseable", 11: "unparseable",
        12: "unparseable", 13: "wrong_type", 14: None}
    assert out[1]["song"] == out[2]["song"] == "Fjørd"
    assert out[5]["length"] == 2.5 and out[1]["length"] == 1.0


@pytest.fixture()
def dataset_copy(data_dir):
    folder = tempfile.mkdtemp(prefix="churnkit-feed-")
    for t in ("listen_events", "listen_lines", "user_accounts"):
        shutil.copyfile(os.path.join(data_dir, "sf0.01", f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    return folder


def test_redelivered_lines_add_nothing(spark, dataset_copy):
    first = as_multiset(feed.merge_feed_into_log(spark, dataset_copy).collect())
    lines = pq.read_table(os.path.join(dataset_copy, "listen_lines.parquet")).to_pandas()
    again = lines.head(50).copy()
    again["line_id"] = again["line_id"] + 10 ** 9
    os.remove(os.path.join(dataset_copy, "listen_lines.parquet"))
    pq.write_table(pa.Table.from_pandas(pd.concat([lines, again]), preserve_index=False),
                   os.path.join(dataset_copy, "listen_lines.parquet"))
    assert feed.merge_feed_once(spark, dataset_copy) == 50
    assert as_multiset(feed.merge_feed_into_log(spark, dataset_copy).collect()) == first


def test_refresh_equals_rebuild_on_merged_log_and_is_a_no_op_without_new_lines(spark, dataset_copy):
    refreshed = feed.refresh_user_features(spark, dataset_copy)
    rebuilt = features.user_features(feed.merged_log(spark, dataset_copy))
    assert as_multiset(refreshed.collect()) == as_multiset(rebuilt.collect())
    name = feed.state_name(log_version(spark, dataset_copy))
    before = all_runs(spark, dataset_copy, name)
    assert before
    again = feed.refresh_user_features(spark, dataset_copy)
    assert all_runs(spark, dataset_copy, name) == before
    assert as_multiset(again.collect()) == as_multiset(refreshed.collect())


def test_a_corrected_page_gives_the_log_a_new_version(spark, dataset_copy):
    before, path = log_version(spark, dataset_copy), os.path.join(dataset_copy, "listen_events.parquet")
    log = pq.read_table(path)
    pages = log["page"].to_pylist()
    pages[0] = "Error" if pages[0] != "Error" else "Home"
    pq.write_table(log.set_column(log.schema.get_field_index("page"), "page", pa.array(pages, log["page"].type)), path)
    spark.catalog.refreshByPath(path)
    assert log_version(spark, dataset_copy) != before


def test_late_events_exceed_one_day(spark, data_dir):
    late = feed.late_feed_events(spark, os.path.join(data_dir, "sf0.01"))
    assert late.where(F.col("lateness_ms") <= 86_400_000).count() == 0
    assert late.count() > 0


def test_refreshed_features_follow_a_grown_log(spark, dataset_copy):
    feed.refresh_user_features(spark, dataset_copy)
    path = os.path.join(dataset_copy, "listen_events.parquet")
    log = pq.read_table(path)
    first = log.slice(0, 50)
    newcomer = first.set_column(first.schema.get_field_index("userId"), "userId", pa.array(["newcomer"] * 50))
    os.remove(path)
    pq.write_table(pa.concat_tables([log, newcomer.cast(log.schema)]), path)
    spark.catalog.refreshByPath(path)
    refreshed = feed.refresh_user_features(spark, dataset_copy)
    assert refreshed.where("userId = 'newcomer'").count() == 1
    rebuilt = features.user_features(feed.merged_log(spark, dataset_copy))
    assert as_multiset(refreshed.collect()) == as_multiset(rebuilt.collect())
