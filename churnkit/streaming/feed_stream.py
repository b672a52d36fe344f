"""Streaming readers and transforms of the JSON-lines feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions import is_clean_user, page_is
from churnkit.operators import feed as feed_ops
from churnkit.spec import DEFAULT_SPEC, LOG_COLUMNS, MS_PER_HOUR

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("received", T.TimestampType()),
    T.StructField("source", T.StringType()), T.StructField("line", T.StringType())])


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that match ``path``, those inside matching folders too.

    Each file is read once; progress lives in the query's checkpoint.  A path
    that matches nothing yet is an error, as in a batch read.
    """
    spark.read.schema(FEED_SCHEMA).parquet(path)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def parsed_stream(lines: DataFrame) -> DataFrame:
    """Parsed lines with ``outcome`` ('valid' / 'quarantine'); raw text kept for quarantine only."""
    parsed = feed_ops.parse_lines(lines.select("line_id", "received", "line"))
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    return parsed.select(
        "line_id", "received", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason", *LOG_COLUMNS, outcome.alias("outcome"))


def valid_stream(lines: DataFrame) -> DataFrame:
    """Valid feed events with their line id."""
    return feed_ops.valid_events(feed_ops.parse_lines(lines), keep=("line_id",))


def distinct_events(valid: DataFrame) -> DataFrame:
    """Each distinct event once (all 18 fields equal = same event), across the whole stream.

    The dedup state keeps one entry per distinct event ever seen, because a
    replayed event may arrive any time later; it is spread over the state
    store partitions by a hash of all 18 fields.
    """
    return valid.select(*LOG_COLUMNS).dropDuplicates(list(LOG_COLUMNS))


def cancellation_counts(valid: DataFrame, spec=DEFAULT_SPEC) -> DataFrame:
    """Per (user, session, ts) cancellation of a user: first line id and number of lines."""
    cancels = valid.where(page_is(spec.page, spec.cancel_event) & is_clean_user(spec.user))
    return cancels.groupBy(spec.user, spec.session, spec.ts).agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("n_lines"))


def new_cancellations(valid: DataFrame, spec=DEFAULT_SPEC) -> DataFrame:
    """Each cancellation the first time it arrives (for a follow-up alert), once ever."""
    cancels = valid.where(page_is(spec.page, spec.cancel_event) & is_clean_user(spec.user))
    return cancels.dropDuplicates([spec.user, spec.session, spec.ts]).select(
        spec.user, spec.session, spec.ts, "line_id")


def hourly_user_plays(events: DataFrame, spec=DEFAULT_SPEC) -> DataFrame:
    """Plays per (UTC event hour, user); late events land in their own hour."""
    plays = events.where(page_is(spec.page, spec.play_event) & F.col(spec.ts).isNotNull())
    start = F.timestamp_millis(F.floor(F.col(spec.ts) / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR))
    return plays.groupBy(start.alias("window_start"), F.col(spec.user).alias("userId")).agg(
        F.count(F.lit(1)).alias("n_plays"))


def user_activity(events: DataFrame, spec=DEFAULT_SPEC) -> DataFrame:
    """Running per-user totals: events, plays, first and last event time."""
    return (events.where(is_clean_user(spec.user)).groupBy(F.col(spec.user).alias("userId")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(page_is(spec.page, spec.play_event)).alias("n_plays"),
        F.min(spec.ts).alias("first_ts"), F.max(spec.ts).alias("last_ts")))
