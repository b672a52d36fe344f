"""Loading a log from JSON text keeps every line, as an event or as malformed text."""

from __future__ import annotations

import math

from churnkit.plans.json_log import load_json_log
from churnkit.plans.workspace import read_latest

# Made-up log lines.
GOOD = ['{"userId": "7", "ts": 5, "page": "Home", "length": "NaN"}', '{"song": "caf\\u00e9", "extra": [1]}', "{}",
        '{"userId": null, "length": 3}']
BAD = ["", "[1]", '{"ts": "5"}', '{"length": "3.5"}', '{"ts": 1}{"ts": 2}', '{"userId": "7", "ts"', "<html>"]


def test_lines_are_events_or_kept_as_they_were(spark, tmp_path):
    text = spark.createDataFrame([(line,) for line in GOOD + BAD], "value string")
    rows = load_json_log(spark, str(tmp_path), text).collect()
    assert len(rows) == len(GOOD)
    assert {r.song for r in rows} == {None, "café"}
    assert sorted(str(r.length) for r in rows) == ["3.0", "None", "None", "nan"]
    assert any(r.userId == "7" and math.isnan(r.length) for r in rows)
    kept = read_latest(spark, str(tmp_path), "json_log").where("outcome = 'malformed'")
    assert sorted(r.line for r in kept.collect()) == sorted(BAD)


def test_empty_text_gives_an_empty_log(spark, tmp_path):
    assert load_json_log(spark, str(tmp_path), spark.createDataFrame([], "value string")).count() == 0
