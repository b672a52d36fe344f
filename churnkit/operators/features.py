"""Per-user churn labels and behavioural features.

The user table is built as one two-level aggregation: events -> sessions ->
users.  Both levels are plain hash aggregates with map-side partial
aggregation, so a user holding a large share of the log is combined inside
each map task before any shuffle and never lands whole in one task.  The
gender index is a tiny table (one row per gender value); below a fixed size
it is applied as literal maps inside the aggregation (an integer rank keeps
the aggregation buffers fixed-width), above it by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions import flag, is_clean_user, on_page, page_is, utc_day_number, utc_hour
from churnkit.operators.cleaning import clean_events, fill_features
from churnkit.spec import DEFAULT_SPEC, LogSpec


def user_spine(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct user ids of a clean log."""
    return clean.select(spec.user).distinct()


def churned_users(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct users with at least one cancellation confirmation."""
    return (clean.where(on_page(spec.page, spec.cancel_event))
            .select(spec.user).distinct())


def user_labels(clean: DataFrame, event: str | None = None,
                spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """1 for users with at least one ``event`` (default: cancellation), else 0.

    A single aggregation replaces collecting the churned ids to the driver.
    """
    event = event or spec.cancel_event
    return (clean.groupBy(spec.user)
            .agg(F.max(flag(page_is(spec.page, event))).alias("label")))


def index_category(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Category index of a column's values by descending row count, ties by value.

    Returns ``(<name>, n_events, <name>_index)``; NULL, if present, gets the
    last index (the number of non-NULL values).  One row per distinct value,
    so the ranking window runs over a small table.
    """
    name = name or column
    counts = df.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("n_events"))
    w = Window.orderBy(F.col(name).isNull(), F.desc("n_events"), F.asc(name))
    return counts.select(
        name, "n_events",
        (F.row_number().over(w) - 1).cast("double").alias(f"{name}_index"),
    )


def gender_index(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Gender category index: ``(gender, n_events, gender_index)`` over clean events."""
    return index_category(clean, spec.gender, "gender")


def attach_features(users: DataFrame, *tables: DataFrame, key: str = "userId") -> DataFrame:
    """Left-join per-user tables onto a user spine; users absent from a table get NULLs.

    Each table must have one row per ``key``, so no join multiplies rows.
    """
    out = users
    for t in tables:
        out = out.join(t, key, "left")
    return out


def session_partials(events: DataFrame, spec: LogSpec = DEFAULT_SPEC,
                     feature_mask: Column | None = None,
                     label_mask: Column | None = None,
                     label_event: str | None = None,
                     gender_rank: Column | None = None) -> DataFrame:
    """First aggregation level: one row per (user, session).

    ``feature_mask`` selects the rows that feed features (default all);
    ``label_mask`` the rows that may set the label (default all); a mask that
    is NULL for a row excludes it.  NULL sessionId is one session.
    """
    fm = F.coalesce(feature_mask, F.lit(False)) if feature_mask is not None else F.lit(True)
    lm = F.coalesce(label_mask, F.lit(False)) if label_mask is not None else F.lit(True)
    label_event = label_event or spec.cancel_event
    ts = F.col(spec.ts)
    play = fm & page_is(spec.page, spec.play_event)
    return events.groupBy(spec.user, spec.session).agg(
        F.count_if(fm).alias("n_events"),
        F.count_if(play).alias("n_plays"),
        F.count_if(play & F.col(spec.song).isNotNull()).alias("n_songs"),
        F.sum(F.when(play, utc_hour(ts))).alias("hour_sum"),
        F.count_if(play & ts.isNotNull()).alias("n_timed_plays"),
        F.min(F.when(fm, ts)).alias("first_ts"),
        F.max(F.when(fm, ts)).alias("last_ts"),
        F.max(flag(lm & page_is(spec.page, label_event))).alias("has_label_event"),
        F.count_if(fm & page_is(spec.page, spec.error_event)).alias("n_errors"),
        F.max(F.when(fm, F.col(spec.gender) if gender_rank is None else gender_rank)).alias("gender"),
    )


def merge_partials(partials: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Combine several partial rows of the same (user, session) into one.

    Session partials are sums, minima, maxima and flags, so partials of old
    and new events merge exactly; this is what lets a stream update a user's
    features from the user's session rows instead of the whole log.
    """
    return partials.groupBy(spec.user, spec.session).agg(
        *[F.sum(c).alias(c) for c in ("n_events", "n_plays", "n_songs", "hour_sum",
                                        "n_timed_plays", "n_errors")],
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.max("has_label_event").alias("has_label_event"), F.max("gender").alias("gender"))


def index_from_counts(counts: DataFrame) -> DataFrame:
    """Gender index from ``(gender, n_events)`` rows; counts of one value are summed first."""
    totals = counts.groupBy("gender").agg(F.sum("n_events").alias("n_events"))
    w = Window.orderBy(F.col("gender").isNull(), F.desc("n_events"), F.asc("gender"))
    return totals.select("gender", F.col("n_events").cast("bigint"),
                         (F.row_number().over(w) - 1).cast("double").alias("gender_index"))


def features_from_partials(partials: DataFrame, index: DataFrame, fill: bool = True,
                           spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """The user table (with raw gender) from session partials and a gender index."""
    users = user_aggregates(partials, spec)
    table = attach_gender_index(users, index).select(
        F.col(spec.user).alias("userId"), F.col("label").cast("int"),
        F.col("avg_play_hour").cast("double"), F.col("gender_dum").cast("double"),
        F.col("days_active").cast("int"), F.col("n_sessions").cast("bigint"),
        F.col("avg_sess_songs").cast("double"), F.col("n_errors").cast("bigint"), F.col("gender"))
    return fill_features(table) if fill else table


def user_aggregates(sessions: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Second level: one row per user with a feature row, label and raw gender."""
    featured = F.col("n_events") > 0
    with_play = F.col("n_plays") > 0
    return (sessions.groupBy(spec.user).agg(
        F.max("has_label_event").cast("int").alias("label"),
        F.try_divide(F.sum("hour_sum").cast("double"), F.sum("n_timed_plays")).alias("avg_play_hour"),
        F.max("gender").alias("gender"),
        (utc_day_number(F.max("last_ts")) - utc_day_number(F.min("first_ts"))).cast("int")
        .alias("days_active"),
        F.count_if(featured).alias("n_sessions"),
        F.avg(F.when(with_play, F.col("n_songs"))).alias("avg_sess_songs"),
        F.sum("n_errors").alias("n_errors_raw"),
    ).where(F.col("n_sessions") > 0)
     .withColumn("n_errors", F.nullif(F.col("n_errors_raw"), F.lit(0)).cast("bigint"))
     .drop("n_errors_raw"))


def attach_gender_index(users: DataFrame, index: DataFrame) -> DataFrame:
    """Map each user's gender to its index with a NULL-safe equi-join.

    A user without gender matches the index's NULL row, whose index is the
    number of non-NULL values.  ``index`` has one row per gender value, so
    adaptive execution turns the join into a broadcast after measuring it; the
    user table is not shuffled for it.
    """
    idx = index.select(F.col("gender").alias("_g"), F.col("gender_index").alias("gender_dum"))
    joined = users.join(idx, users["gender"].eqNullSafe(idx["_g"]), "left")
    return joined.drop("_g")


# Largest number of distinct gender values mapped inline as literal maps, which
# are searched entry by entry for every event; a larger domain is joined with
# the index table.
MAX_CATEGORIES = 32


class _CategoryMaps:
    def __init__(self, rank_of, index_of_rank, value_of_rank, null_index):
        self.rank_of = rank_of
        self.index_of_rank = index_of_rank
        self.value_of_rank = value_of_rank
        self.null_index = null_index


def _literal_map(pairs, map_type: str):
    if not pairs:
        return F.create_map().cast(map_type)
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv]).cast(map_type)


def _category_maps(rows) -> _CategoryMaps:
    """Literal maps between gender text, its code-point rank and its category index.

    Spark orders strings by their UTF-8 bytes, which is code-point order, so
    the greatest rank is the greatest gender text.
    """
    values = sorted((r["gender"] for r in rows if r["gender"] is not None),
                    key=lambda v: v.encode("utf-8"))
    index = {r["gender"]: r["gender_index"] for r in rows}
    null_index = index.get(None, float(len(values)))
    rank_of = _literal_map([(v, i) for i, v in enumerate(values)], "map<string,int>")
    index_of_rank = _literal_map([(i, index[v]) for i, v in enumerate(values)], "map<int,double>")
    value_of_rank = _literal_map([(i, v) for i, v in enumerate(values)], "map<int,string>")
    return _CategoryMaps(rank_of, index_of_rank, value_of_rank, null_index)


def user_features(events: DataFrame, fill: bool = True, spec: LogSpec = DEFAULT_SPEC,
                  label_event: str | None = None,
                  feature_mask: Column | None = None,
                  label_mask: Column | None = None,
                  already_clean: bool = False,
                  index: DataFrame | None = None,
                  keep_gender: bool = False) -> DataFrame:
    """The user table: label plus six behavioural features.

    Columns ``userId, label, avg_play_hour, gender_dum, days_active, n_sessions,
    avg_sess_songs, n_errors``.  With ``fill=False`` absent behaviour stays NULL
    (for cohort comparisons); ``fill=True`` zero-fills for models.

    ``label_event`` swaps the churn event (for example ``Downgrade``).
    ``feature_mask`` / ``label_mask`` restrict which rows feed the features and
    the label, which gives leak-free tables with a time cutoff; users are those
    with at least one feature row, and the gender index is fit on feature rows.
    ``index`` supplies a gender index fit elsewhere (for example on a whole log
    when only some users are recomputed); ``keep_gender`` adds the raw gender.
    """
    clean = events if already_clean else clean_events(events, spec)
    if index is None:
        index_rows = clean if feature_mask is None else clean.where(feature_mask)
        index = gender_index(index_rows, spec)
    categories = index.limit(MAX_CATEGORIES + 1).collect()
    if len(categories) <= MAX_CATEGORIES:
        maps = _category_maps(categories)
        g = F.col(spec.gender)
        rank = F.when(g.isNotNull(), maps.rank_of[g])
        sessions = session_partials(clean, spec, feature_mask, label_mask, label_event, rank)
        users = (user_aggregates(sessions, spec)
                 .withColumn("gender_dum", F.coalesce(maps.index_of_rank[F.col("gender")],
                                                      F.lit(maps.null_index)))
                 .withColumn("gender", maps.value_of_rank[F.col("gender")]))
    else:
        sessions = session_partials(clean, spec, feature_mask, label_mask, label_event)
        users = attach_gender_index(user_aggregates(sessions, spec), index)
    extra = [F.col("gender")] if keep_gender else []
    table = users.select(
        F.col(spec.user).alias("userId"),
        F.col("label").cast("int"),
        F.col("avg_play_hour").cast("double"),
        F.col("gender_dum").cast("double"),
        F.col("days_active").cast("int"),
        F.col("n_sessions").cast("bigint"),
        F.col("avg_sess_songs").cast("double"),
        F.col("n_errors").cast("bigint"),
        *extra,
    )
    return fill_features(table) if fill else table


def user_gender(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per user: the greatest non-NULL gender and its category index."""
    index = gender_index(clean, spec)
    categories = index.limit(MAX_CATEGORIES + 1).collect()
    g = F.col(spec.gender)
    if len(categories) > MAX_CATEGORIES:
        users = clean.groupBy(spec.user).agg(F.max(g).alias("gender"))
        return attach_gender_index(users, index).select(
            F.col(spec.user).alias("userId"), "gender", "gender_dum")
    maps = _category_maps(categories)
    users = clean.groupBy(spec.user).agg(F.max(F.when(g.isNotNull(), maps.rank_of[g])).alias("_r"))
    return users.select(
        F.col(spec.user).alias("userId"), maps.value_of_rank[F.col("_r")].alias("gender"),
        F.coalesce(maps.index_of_rank[F.col("_r")], F.lit(maps.null_index)).cast("double")
        .alias("gender_dum"))


def avg_play_hour(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per user with a play: mean UTC hour of day of the plays (arithmetic, not circular)."""
    plays = clean.where(on_page(spec.page, spec.play_event))
    return plays.groupBy(F.col(spec.user).alias("userId")).agg(
        F.avg(utc_hour(spec.ts).cast("double")).alias("avg_play_hour"))


def activity_span(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per user: first and last non-NULL event time over all event types."""
    return clean.groupBy(F.col(spec.user).alias("userId")).agg(
        F.min(spec.ts).alias("first_ts"), F.max(spec.ts).alias("last_ts"))


def days_active(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per user: UTC calendar days between the first and the last event (a span)."""
    return activity_span(clean, spec).select(
        "userId",
        (utc_day_number("last_ts") - utc_day_number("first_ts")).cast("int").alias("days_active"))


def sessions_per_user(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per user: distinct sessionId values, NULL counting as one session."""
    return (clean.select(spec.user, spec.session).distinct()
            .groupBy(F.col(spec.user).alias("userId"))
            .agg(F.count(F.lit(1)).alias("n_sessions")))


def avg_songs_per_session(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per user with a play: mean non-NULL songs per session that has a play."""
    plays = clean.where(on_page(spec.page, spec.play_event))
    return (plays.groupBy(spec.user, spec.session)
            .agg(F.count(spec.song).alias("n_songs"))
            .groupBy(F.col(spec.user).alias("userId"))
            .agg(F.avg(F.col("n_songs").cast("double")).alias("avg_sess_songs")))


def errors_per_user(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per user: number of Error events, NULL (not 0) when there are none."""
    return clean.groupBy(F.col(spec.user).alias("userId")).agg(
        F.nullif(F.count_if(page_is(spec.page, spec.error_event)), F.lit(0))
        .cast("bigint").alias("n_errors"))
