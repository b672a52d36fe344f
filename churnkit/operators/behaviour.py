"""Behavioural summaries: subscription periods, listening hours, sessions,
action rates, cohort comparisons, duplicates and user samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions import (flag, id_bucket, is_clean_user, on_page, page_is, utc_day_number, utc_hour,
                                utc_week_number, week_start)
from churnkit.operators.cleaning import select_events
from churnkit.operators.equal_rows import row_hashes, rows_by_hash
from churnkit.operators.features import user_labels
from churnkit.spec import DEFAULT_SPEC, FEATURE_COLUMNS, LogSpec

# Sentinel bucket for rows with a NULL timestamp; sorts after every real bucket
# in descending order.
_NULL_BUCKET = -(2 ** 63)


def listening_periods(events: DataFrame, spec: LogSpec = DEFAULT_SPEC,
                      bucket_ms: int = 600_000) -> DataFrame:
    """Number each play and cancellation by the user's cancellations at or after it.

    ``period`` of a row is the number of cancellation rows of the same user
    (NULL and '' ids are one group each) whose ``ts`` is at or after the row's
    ``ts``: period 0 follows the last cancellation.  A row with NULL ``ts`` gets
    all the user's cancellations; a cancellation with NULL ``ts`` counts only
    for NULL-``ts`` rows.

    A window over each user's whole history would put a heavy user in one
    task.  Instead time is cut into buckets of ``bucket_ms``:

    * inside a (user, bucket) a running window counts cancellations at or
      after each row (RANGE frame, so equal ``ts`` count together);
    * a small per-(user, bucket) table carries the number of cancellations in
      later buckets, by a window whose size per user is bounded by the time
      span divided by the bucket width, not by the user's event count.

    The two are joined on (user, bucket), where the carry side has one row
    per key.
    """
    u = F.col(spec.user)
    rows = (select_events(events, [spec.play_event, spec.cancel_event], spec)
            .select(
                u.alias("userId"), F.col(spec.page).alias("page"), F.col(spec.ts).alias("ts"),
                F.coalesce(u, F.lit("")).alias("_uk"), u.isNull().alias("_nu"),
                F.coalesce(F.floor(F.col(spec.ts) / F.lit(bucket_ms)).cast("bigint"),
                           F.lit(_NULL_BUCKET)).alias("_bk"),
                flag(page_is(spec.page, spec.cancel_event)).alias("_c")))
    keys = ["_uk", "_nu", "_bk"]
    within_w = (Window.partitionBy(*keys).orderBy(F.col("ts").desc())
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = rows.withColumn("_within", F.sum("_c").over(within_w))
    carry_w = (Window.partitionBy("_uk", "_nu").orderBy(F.col("_bk").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (rows.groupBy(*keys).agg(F.sum("_c").alias("_n"))
             .select(*keys, F.coalesce(F.sum("_n").over(carry_w), F.lit(0)).alias("_carry")))
    return (within.join(carry, keys, "inner")
            .select("userId", "page", "ts", (F.col("_within") + F.col("_carry")).cast("bigint")
                    .alias("period")))


def level_transitions(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC, level: str = "level",
                      bucket_ms: int = 600_000) -> DataFrame:
    """Per user: payment-level changes between consecutive events.

    Events with a non-NULL ``ts`` and level are ordered by ``ts`` (ties by
    level); ``n_upgrades`` counts steps from 'free' to 'paid', ``n_downgrades``
    the reverse, and ``first_level`` / ``last_level`` are the ends of the
    sequence.  As for subscription periods, no window spans a user's whole
    history: a window inside each (user, time bucket) finds the changes
    there, and a window over the user's buckets (bounded by the time span
    divided by the bucket width) adds the changes across bucket boundaries.
    """
    ts, lv = F.col(spec.ts), F.col(level)
    rows = clean.where(ts.isNotNull() & lv.isNotNull()).select(
        F.col(spec.user).alias("userId"), ts.alias("ts"), lv.alias("level"),
        F.floor(ts / F.lit(bucket_ms)).cast("bigint").alias("_bk"))
    w = Window.partitionBy("userId", "_bk").orderBy("ts", "level")
    prev = F.lag("level").over(w)
    steps = rows.select("userId", "_bk", "ts", "level",
                        ((prev == "free") & (F.col("level") == "paid")).cast("int").alias("_up"),
                        ((prev == "paid") & (F.col("level") == "free")).cast("int").alias("_down"))
    buckets = steps.groupBy("userId", "_bk").agg(
        F.coalesce(F.sum("_up"), F.lit(0)).alias("_up"),
        F.coalesce(F.sum("_down"), F.lit(0)).alias("_down"),
        F.min(F.struct("ts", "level")).alias("_first"),
        F.max(F.struct("ts", "level")).alias("_last"))
    bw = Window.partitionBy("userId").orderBy("_bk")
    before = F.lag(F.col("_last.level")).over(bw)
    edges = buckets.select(
        "userId", "_bk", "_up", "_down", "_first", "_last",
        ((before == "free") & (F.col("_first.level") == "paid")).cast("int").alias("_edge_up"),
        ((before == "paid") & (F.col("_first.level") == "free")).cast("int").alias("_edge_down"))
    return edges.groupBy("userId").agg(
        (F.sum("_up") + F.coalesce(F.sum("_edge_up"), F.lit(0))).cast("bigint").alias("n_upgrades"),
        (F.sum("_down") + F.coalesce(F.sum("_edge_down"), F.lit(0))).cast("bigint").alias("n_downgrades"),
        F.min("_first").getField("level").alias("first_level"),
        F.max("_last").getField("level").alias("last_level"))


def plays_per_period(periods: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Plays per (user, period); periods without plays are absent."""
    return (periods.where(on_page("page", spec.play_event))
            .groupBy("userId", "period").agg(F.count(F.lit(1)).alias("n_plays")))


def avg_plays_per_period(per_period: DataFrame) -> DataFrame:
    """Mean plays over all (user, period) rows, each weighing once."""
    return per_period.agg(F.avg(F.col("n_plays").cast("double")).alias("avg_plays"))


def play_log(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean plays with their UTC hour of day (NULL when ``ts`` is NULL)."""
    return (clean.where(on_page(spec.page, spec.play_event))
            .withColumn("hour", utc_hour(spec.ts)))


def plays_by_hour(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Plays per UTC hour of day, hours without plays absent, ordered by hour."""
    return (play_log(clean, spec).where(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("n_plays"))
            .orderBy("hour"))


def cohort_means(users_unfilled: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Mean of each feature per label over the users where it is not NULL."""
    return users_unfilled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_users"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in columns])


def churn_rate_summary(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Users, churned users and churn rate of a clean log."""
    labels = user_labels(clean, spec=spec)
    return labels.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.sum("label"), F.lit(0)).cast("bigint").alias("n_churned"),
    ).withColumn("churn_rate", F.try_divide(F.col("n_churned").cast("double"), F.col("n_users")))


def churn_rate_by_level(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC,
                        level: str = "level") -> DataFrame:
    """Churn rate of users grouped by their payment level at their latest event.

    The latest level is the level of the greatest non-NULL ``ts`` (ties to the
    greatest level); users whose every ``ts`` is NULL fall in the NULL group.
    The log is first reduced to one row per user and level.
    """
    ts = F.col("_ts")
    per_level = clean.groupBy(spec.user, level).agg(
        F.max(spec.ts).alias("_ts"), F.max(flag(page_is(spec.page, spec.cancel_event))).alias("label"))
    per_user = per_level.groupBy(spec.user).agg(
        F.max(F.when(ts.isNotNull(), F.struct(ts.alias("t"), F.col(level).alias("v")))).alias("_last"),
        F.max("label").alias("label"))
    return (per_user.groupBy(F.col("_last.v").alias("level")).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("label").cast("bigint").alias("n_churned"))
        .withColumn("churn_rate", F.col("n_churned") / F.col("n_users")))


def churn_lead_time(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per churned user: time from the first Downgrade visit to the first cancellation.

    One row per user with a cancellation confirmation at a non-NULL ``ts``.
    ``first_downgrade_ts`` is the user's earliest Downgrade visit if it comes
    at or before the first cancellation, else NULL; ``lead_days`` counts UTC
    calendar days and ``lead_ms`` milliseconds between the two.  The earliest
    Downgrade precedes the first cancellation exactly when any does, so one
    aggregation per user suffices.
    """
    ts = F.col(spec.ts)
    per_user = clean.groupBy(F.col(spec.user).alias("userId")).agg(
        F.min(F.when(page_is(spec.page, spec.downgrade_event), ts)).alias("_dg"),
        F.min(F.when(page_is(spec.page, spec.cancel_event), ts)).alias("first_cancel_ts"))
    first_dg = F.when(F.col("_dg") <= F.col("first_cancel_ts"), F.col("_dg"))
    return (per_user.where(F.col("first_cancel_ts").isNotNull())
            .select("userId", first_dg.alias("first_downgrade_ts"), "first_cancel_ts")
            .withColumn("lead_days", (utc_day_number("first_cancel_ts")
                                      - utc_day_number("first_downgrade_ts")).cast("int"))
            .withColumn("lead_ms", (F.col("first_cancel_ts") - F.col("first_downgrade_ts")).cast("bigint")))


def session_summary(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (user, session): events, plays, songs, time range, cancellation."""
    play = page_is(spec.page, spec.play_event)
    return clean.groupBy(F.col(spec.user).alias("userId"), F.col(spec.session).alias("sessionId")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(play).alias("n_plays"),
        F.count_if(play & F.col(spec.song).isNotNull()).alias("n_songs"),
        F.min(spec.ts).alias("first_ts"),
        F.max(spec.ts).alias("last_ts"),
        F.max(page_is(spec.page, spec.cancel_event)).alias("has_cancel"),
    )


def active_users_by_day(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct users active on each day, in the 7 days and in the 28 days that end with it.

    A user enters a count on an active day and leaves it when the span has
    passed, unless active again before.  Adding up entries and exits per day
    gives the counts without copying each active day into every span it is in.
    Days without a user in the last 28 days are left out.
    """
    days = (clean.where(F.col(spec.ts).isNotNull())
            .select(F.col(spec.user).alias("userId"), utc_day_number(spec.ts).alias("day")).distinct())
    again = F.lead("day").over(Window.partitionBy("userId").orderBy("day"))

    def change(day, *amounts):
        names = ("users_1d", "users_7d", "users_28d")
        return F.struct(day.alias("day"), *[F.lit(a).cast("bigint").alias(c) for c, a in zip(names, amounts)])

    day = F.col("day")
    moves = (days.withColumn("_again", again)
             .select(F.inline(F.array(change(day, 1, 1, 1),
                                      change(F.least(day + 7, F.col("_again")), 0, -1, 0),
                                      change(F.least(day + 28, F.col("_again")), 0, 0, -1)))))
    sums = [F.sum(c).alias(c) for c in ("users_1d", "users_7d", "users_28d")]
    daily = moves.groupBy("day").agg(*sums)
    # Days without events need a row too; from here on there are a few rows per day of the log.
    gaps = (daily.where("users_1d > 0").select(F.explode(F.sequence(day, day + 28)).alias("day"))
            .select(F.inline(F.array(change(day, 0, 0, 0)))))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (daily.unionByName(gaps).groupBy("day").agg(*sums)
            .select("day", "users_1d", F.sum("users_7d").over(so_far).alias("users_7d"),
                    F.sum("users_28d").over(so_far).alias("users_28d"),
                    F.sum("users_1d").over(ahead).alias("_to_come"))
            .where("users_28d > 0 AND _to_come > 0")
            .select(F.date_from_unix_date(day.cast("int")).alias("day"), "users_1d", "users_7d", "users_28d"))


def weekly_retention(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC,
                     registration: str = "registration") -> DataFrame:
    """Of the users who registered in one week, how many were active in each later week.

    The log is reduced to one row per user and week before users are formed,
    so a user's list of active weeks is as short as the log has weeks.
    """
    weekly = (clean.groupBy(F.col(spec.user).alias("userId"), utc_week_number(spec.ts).alias("active"))
              .agg(F.min(registration).alias("registration")))
    users = (weekly.groupBy("userId")
             .agg(utc_week_number(F.min("registration")).alias("joined"), F.collect_set("active").alias("active"))
             .where(F.col("joined").isNotNull()))
    cohorts = users.groupBy("joined").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (users.select("joined", F.explode("active").alias("active"))
              .select("joined", (F.col("active") - F.col("joined")).cast("int").alias("week")).where("week >= 0")
              .groupBy("joined", "week").agg(F.count(F.lit(1)).alias("n_active")))
    return active.join(cohorts, "joined").select(
        week_start("joined").alias("cohort_week"), "week", "cohort_users", "n_active",
        (F.col("n_active") / F.col("cohort_users")).alias("retention"))


def user_action_rates(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per user and page: events and events per active day (distinct UTC dates).

    One scan: the log is first reduced to counts per (user, UTC day, page);
    page totals and active days are both derived from that much smaller table.
    """
    daily = clean.groupBy(F.col(spec.user).alias("userId"), utc_day_number(spec.ts).alias("_day"),
                          F.col(spec.page).alias("page")).agg(F.count(F.lit(1)).alias("_n"))
    per_page = daily.groupBy("userId", "page").agg(F.sum("_n").alias("n_events"))
    # Counting days that hold events (every daily row does) keeps both branches
    # reading the same columns of ``daily``, so Spark reuses its shuffle.
    days = daily.groupBy("userId").agg(
        F.count_distinct(F.when(F.col("_n") > 0, F.col("_day"))).alias("active_days"))
    return (per_page.join(days, "userId", "left")
            .withColumn("active_days", F.coalesce(F.col("active_days"), F.lit(0)).cast("bigint"))
            .withColumn("n_events", F.col("n_events").cast("bigint"))
            .withColumn("events_per_day",
                        F.try_divide(F.col("n_events").cast("double"), F.col("active_days"))))


def cohort_action_rates(rates: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per label and page: events per user and per active day of the cohort.

    ``rates`` has a row per user and page, so it also tells who cancelled.
    """
    labels = rates.groupBy("userId").agg(
        F.max(flag(page_is("page", spec.cancel_event))).alias("label"), F.max("active_days").alias("active_days"))
    cohorts = (labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.sum("active_days"), F.lit(0)).alias("cohort_days")))
    per_page = (rates.join(labels.select("userId", "label"), "userId", "inner")
                .groupBy("label", "page").agg(F.sum("n_events").alias("n_events")))
    return (per_page.join(cohorts, "label", "inner").select(
        F.col("label").cast("int"), "page", F.col("n_users").cast("bigint"),
        F.col("n_events").cast("bigint"),
        (F.col("n_events") / F.col("n_users")).alias("events_per_user"),
        F.try_divide(F.col("n_events").cast("double"), F.col("cohort_days"))
        .alias("events_per_active_day")))


def duplicate_events(df: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL = NULL, NaN = NaN) with their size.

    Hashes are counted first; only rows whose hash repeats are compared whole.
    """
    repeated = (row_hashes(df, df.columns).groupBy("row_hash").agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") > 1).select("row_hash"))
    return (rows_by_hash(df, df.columns, repeated).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def sample_users(df: DataFrame, fraction_percent: int = 10, seed: int = 42,
                 spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Whole histories of a stable sample of users (hash bucket below the percentage).

    The choice depends on the id alone, so any per-user result on the sample
    equals the full log's result for the sampled users.  A pure filter: no
    shuffle.
    """
    return df.where(is_clean_user(spec.user)
                    & (id_bucket(spec.user, seed) < F.lit(fraction_percent)))
