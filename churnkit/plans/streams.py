"""Streaming jobs over the feed.

Each job runs its Structured Streaming query over the feed files of the
dataset folder with an ``availableNow`` trigger: it processes every line not
yet in its checkpoint, in micro-batches, then stops, and returns the job's
current result table.  Run again (or after a crash) it resumes from the
checkpoint; a scheduler can run the same code with a processing-time trigger
to keep it going.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions import is_clean_user
from churnkit.plans.models import train_churn_models
from churnkit.plans.workspace import dataset_dir, latest_run, log_version, write_table
from churnkit.sources import read_events
from churnkit.sources.tables import feed_path
from churnkit.spec import LOG_COLUMNS
from churnkit.streaming import feed_stream
from churnkit.streaming.silence import SilenceWatch
from churnkit.streaming.sinks import ChangelogSink, latest_by_key, read_changelog
from churnkit.streaming.user_state import UserFeatureState


def _folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    return dataset_dir(spark, tables_dir, "streams", name)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _lines(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None):
    """The feed files of the dataset folder as a stream."""
    return feed_stream.read_feed_stream(spark, feed_path(tables_dir), max_files_per_trigger)


def run_ingest_stream(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Parse lines continuously into one exactly-once file sink partitioned by outcome."""
    q = (feed_stream.parsed_stream(lines).writeStream.format("parquet")
         .partitionBy("outcome")
         .option("path", f"{folder}/table").option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    _run(q)


def stream_ingest_listen_lines(spark: SparkSession, tables_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the feed continuously: valid events to the log sink, bad lines to the quarantine."""
    folder = _folder(spark, tables_dir, "ingest")
    run_ingest_stream(spark, _lines(spark, tables_dir, max_files_per_trigger), folder)
    table = spark.read.parquet(f"{folder}/table")
    return table.where(F.col("outcome") == "valid").select("line_id", *LOG_COLUMNS)


def stream_ingest_quarantine(spark: SparkSession, tables_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming ingest's quarantine: invalid lines with their reason."""
    folder = _folder(spark, tables_dir, "ingest")
    run_ingest_stream(spark, _lines(spark, tables_dir, max_files_per_trigger), folder)
    table = spark.read.parquet(f"{folder}/table")
    return table.where(F.col("outcome") == "quarantine").select("line_id", "received", "line", "reason")


def _run_update(agg: DataFrame, folder: str) -> None:
    q = (agg.writeStream.outputMode("update").foreachBatch(ChangelogSink(f"{folder}/changes"))
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    _run(q)


def stream_churn_events(spark: SparkSession, tables_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Cancellations from the feed: alerts emitted once each, plus per-cancellation line counts."""
    folder = _folder(spark, tables_dir, "churn_events")
    valid = feed_stream.valid_stream(_lines(spark, tables_dir, max_files_per_trigger))
    alerts = (feed_stream.new_cancellations(valid).writeStream.format("parquet")
              .option("path", f"{folder}/alerts").option("checkpointLocation", f"{folder}/alerts_checkpoint")
              .trigger(availableNow=True).start())
    _run(alerts)
    counts = feed_stream.cancellation_counts(feed_stream.valid_stream(_lines(spark, tables_dir, max_files_per_trigger)))
    _run_update(counts, folder)
    changes = read_changelog(spark, f"{folder}/changes", counts.schema)
    return latest_by_key(changes, ["userId", "sessionId", "ts"], ["first_line_id", "n_lines"])


def stream_plays_by_hour(spark: SparkSession, tables_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Plays and listeners per UTC event hour from the feed, late events in their own hour."""
    folder = _folder(spark, tables_dir, "plays_by_hour")
    events = feed_stream.distinct_events(feed_stream.valid_stream(_lines(spark, tables_dir, max_files_per_trigger)))
    per_user = feed_stream.hourly_user_plays(events)
    _run_update(per_user, folder)
    changes = read_changelog(spark, f"{folder}/changes", per_user.schema)
    latest = latest_by_key(changes, ["window_start", "userId"], ["n_plays"])
    return latest.groupBy("window_start").agg(
        F.sum("n_plays").cast("bigint").alias("n_plays"),
        F.count_if(is_clean_user("userId")).cast("bigint").alias("n_users"))


def stream_user_activity(spark: SparkSession, tables_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-user activity totals over the distinct feed events."""
    folder = _folder(spark, tables_dir, "user_activity")
    events = feed_stream.distinct_events(feed_stream.valid_stream(_lines(spark, tables_dir, max_files_per_trigger)))
    activity = feed_stream.user_activity(events)
    _run_update(activity, folder)
    changes = read_changelog(spark, f"{folder}/changes", activity.schema)
    return latest_by_key(changes, ["userId"], ["n_events", "n_plays", "first_ts", "last_ts"])


def stream_silent_users(spark: SparkSession, tables_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Users of the feed silent for more than two days, each alerted once; the table is written anew after every run."""
    folder = _folder(spark, tables_dir, "silent_users")
    watch = SilenceWatch(folder)
    q = (_lines(spark, tables_dir, max_files_per_trigger).writeStream.foreachBatch(watch)
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return write_table(spark, tables_dir, "silent_users", watch.silent_users(spark))


def _run_user_state(spark: SparkSession, tables_dir: str, folder: str, model: PipelineModel | None = None,
                    max_files_per_trigger: int | None = None) -> UserFeatureState:
    """Bring the user state in ``folder`` up to date; a new folder starts from the log and reads the whole feed."""
    state = UserFeatureState(spark, f"{folder}/state", read_events(spark, tables_dir), model)
    state.ensure_base()
    valid = feed_stream.valid_stream(_lines(spark, tables_dir, max_files_per_trigger))
    q = (valid.writeStream.foreachBatch(state)
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return state


def stream_user_features(spark: SparkSession, tables_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """User feature table kept current as feed events stream in; a changed log starts a new state."""
    folder = _folder(spark, tables_dir, f"user_features/{log_version(spark, tables_dir)}")
    return _run_user_state(spark, tables_dir, folder, None, max_files_per_trigger).features()


def stream_score_users(spark: SparkSession, tables_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Churn scores of users, redone with the saved model whenever their features change.

    A retrained model or a changed log starts a new state, so no user keeps a score of an older model.
    """
    if latest_run(spark, tables_dir, "model_selected") is None:
        train_churn_models(spark, tables_dir)
    path = latest_run(spark, tables_dir, "model_selected")
    trained = os.path.basename(path).removeprefix("run=")
    folder = _folder(spark, tables_dir, f"score_users/{log_version(spark, tables_dir)}/{trained}")
    return _run_user_state(spark, tables_dir, folder, PipelineModel.load(path), max_files_per_trigger).scores()
