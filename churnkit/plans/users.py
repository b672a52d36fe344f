"""User-level jobs: cleaning, churn labels, features, sessions and behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import behaviour, cleaning, features
from churnkit.operators.scores import usable_scores
from churnkit.plans.workspace import output_root, write_table
from churnkit.sources import read_events, read_feed_lines, read_table
from churnkit.spec import DEFAULT_SPEC
from churnkit.streaming.feed_stream import distinct_events, user_activity, valid_stream

# Start of the forecast window: 2026-11-16 00:00:00 UTC in epoch milliseconds.
FORECAST_CUTOFF_MS = 1_794_787_200_000
# User whose history the timeline job shows.
TIMELINE_USER = "100"


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_events(read_events(spark, tables_dir))


def clean_listen_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop events without a user and write the clean log table."""
    return write_table(spark, tables_dir, "clean_listen_events", _clean(spark, tables_dir))


def flag_churn_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean log with a churn flag on cancellation confirmations."""
    return cleaning.flag_churn(_clean(spark, tables_dir))


def churn_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean log's cancellation confirmation events."""
    return cleaning.churn_events(_clean(spark, tables_dir))


def downgrade_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downgrade events of the uncleaned log."""
    return cleaning.downgrade_events(read_events(spark, tables_dir))


def user_timeline(spark: SparkSession, tables_dir: str, user: str = TIMELINE_USER,
                  n: int = 10) -> DataFrame:
    """One user's earliest events with the columns of a churn story."""
    return cleaning.user_timeline(_clean(spark, tables_dir), user, n)


def play_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean plays with their UTC hour."""
    return behaviour.play_log(_clean(spark, tables_dir))


def user_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clean user ids."""
    return features.user_spine(_clean(spark, tables_dir))


def churned_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users with a cancellation confirmation."""
    return features.churned_users(_clean(spark, tables_dir))


def user_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn label per clean user."""
    labels = features.user_labels(_clean(spark, tables_dir))
    return labels.select(F.col(DEFAULT_SPEC.user).alias("userId"), F.col("label").cast("int"))


def churn_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, churned users and churn rate."""
    return behaviour.churn_rate_summary(_clean(spark, tables_dir))


def churn_rate_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate by each user's payment level at the latest event (paid vs free)."""
    return behaviour.churn_rate_by_level(_clean(spark, tables_dir))


def churn_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per churned user: days from the first Downgrade visit to the first cancellation."""
    return behaviour.churn_lead_time(_clean(spark, tables_dir))


def user_level_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: free-to-paid and paid-to-free changes over time, as churn precursors."""
    return behaviour.level_transitions(_clean(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-session events, plays, songs, time range and cancellation."""
    return behaviour.session_summary(_clean(spark, tables_dir))


def avg_play_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean UTC hour of each user's plays."""
    return features.avg_play_hour(_clean(spark, tables_dir))


def gender_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender values indexed by descending event frequency."""
    return features.gender_index(_clean(spark, tables_dir))


def user_gender_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's gender and its index."""
    return features.user_gender(_clean(spark, tables_dir))


def activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last event time per user."""
    return features.activity_span(_clean(spark, tables_dir))


def days_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC days between each user's first and last event."""
    return features.days_active(_clean(spark, tables_dir))


def sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sessions per user."""
    return features.sessions_per_user(_clean(spark, tables_dir))


def approx_sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per user as a double, for callers that accept an estimate.

    Most users have few sessions, so the exact count moves less data than one
    sketch per user and task would.
    """
    return sessions_per_user(spark, tables_dir).select(
        "userId", F.col("n_sessions").cast("double").alias("n_sessions_est"))


def avg_songs_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean songs per session with a play, per user."""
    return features.avg_songs_per_session(_clean(spark, tables_dir))


def errors_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error events per user, NULL when none."""
    return features.errors_per_user(_clean(spark, tables_dir))


def plays_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per UTC hour of day."""
    return behaviour.plays_by_hour(_clean(spark, tables_dir))


def user_features_unfilled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table before zero-filling."""
    return features.user_features(read_events(spark, tables_dir), fill=False)


def build_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model input table: label and six zero-filled features per user, written."""
    table = features.user_features(read_events(spark, tables_dir), fill=True)
    return write_table(spark, tables_dir, "user_features", table)


def downgrade_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User table labelled by Downgrade visits instead of cancellations."""
    return features.user_features(read_events(spark, tables_dir), fill=True,
                                  label_event=DEFAULT_SPEC.downgrade_event)


def forecast_features(events: DataFrame, cutoff_ms: int = FORECAST_CUTOFF_MS) -> DataFrame:
    """Leak-free user table: features before ``cutoff_ms``, label at or after it."""
    ts = F.col(DEFAULT_SPEC.ts)
    return features.user_features(events, fill=True,
                                  feature_mask=ts.isNotNull() & (ts < F.lit(cutoff_ms)),
                                  label_mask=ts >= F.lit(cutoff_ms))


def forecast_user_features(spark: SparkSession, tables_dir: str,
                           cutoff_ms: int = FORECAST_CUTOFF_MS) -> DataFrame:
    """Write the cutoff user table (features before the cutoff, label after)."""
    table = forecast_features(read_events(spark, tables_dir), cutoff_ms)
    return write_table(spark, tables_dir, "forecast_user_features", table)


def cohort_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each unfilled feature for churned and retained users."""
    return behaviour.cohort_means(user_features_unfilled(spark, tables_dir))


def active_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and four-weekly active users for every day of the log."""
    return behaviour.active_users_by_day(_clean(spark, tables_dir))


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each week's new users still active in each later week."""
    return behaviour.weekly_retention(_clean(spark, tables_dir))


def user_action_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and page: events and events per active day."""
    return behaviour.user_action_rates(_clean(spark, tables_dir))


def cohort_action_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per churn cohort and page: events per user and per active day."""
    return behaviour.cohort_action_rates(user_action_rates(spark, tables_dir))


def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored more than once, with copy counts."""
    output_root(spark)  # a local session gets its checkpoint folder here
    return behaviour.duplicate_events(read_events(spark, tables_dir))


def sample_log_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full histories of a stable tenth of the users, written as the sample log."""
    sample = behaviour.sample_users(read_events(spark, tables_dir), 10, 42)
    return write_table(spark, tables_dir, "sample_log", sample)


def attach_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean user with the churn label, the newest usable churn score and the activity in the feed.

    What a table doesn't know about a user is NULL.
    """
    clean = _clean(spark, tables_dir)
    newest = usable_scores(read_table(spark, tables_dir, "churn_scores")).groupBy("userId").agg(F.max(F.struct("run_at", "probability")).alias("s"))
    activity = user_activity(distinct_events(valid_stream(read_feed_lines(spark, tables_dir))))
    return features.attach_features(
        features.user_spine(clean), features.user_labels(clean), newest.select("userId", "s.*"),
        activity.select("userId", F.col("n_events").alias("n_feed_events"), F.col("last_ts").alias("last_feed_ts")))


def select_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song plays and cancellations of the raw log, from which subscription periods are made."""
    return cleaning.select_events(read_events(spark, tables_dir), [DEFAULT_SPEC.play_event, DEFAULT_SPEC.cancel_event])


def listening_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and cancellations of the raw log numbered by cancellations still ahead."""
    return behaviour.listening_periods(read_events(spark, tables_dir))


def plays_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per user and subscription period."""
    return behaviour.plays_per_period(listening_periods(spark, tables_dir))


def avg_plays_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean plays per user subscription period."""
    return behaviour.avg_plays_per_period(plays_per_period(spark, tables_dir))
