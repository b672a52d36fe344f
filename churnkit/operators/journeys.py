"""What users go through before they cancel: paths of events, account ages and moves between pages.

No window spans a user's or a session's whole history.  Time is cut into
buckets; windows inside a bucket do the fine work, and a window over the few
rows that sum up the buckets links them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions import flag, page_is
from churnkit.operators.cleaning import select_events
from churnkit.spec import DEFAULT_SPEC, MS_PER_DAY, MS_PER_HOUR, LogSpec

TROUBLE = ("Error", "Thumbs Down", "Roll Advert")
DOUBT = ("Help", "Downgrade")


def churn_paths(clean: DataFrame, trouble: Sequence[str] = TROUBLE, doubt: Sequence[str] = DOUBT, within_ms: int = 7 * MS_PER_DAY,
                spec: LogSpec = DEFAULT_SPEC, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Cancellations that follow trouble and then doubt: ``userId, cancel_ts, doubt_ts, trouble_ts``.

    Each event of a path has a greater ``ts`` than the one before, and the whole
    path takes at most ``within_ms``.  Of all paths to a cancellation, the one
    with the latest doubt, and the latest trouble before it, is given.
    """
    ts, page = F.col(spec.ts), F.col(spec.page)
    events = (select_events(clean, [*trouble, *doubt, spec.cancel_event], spec).where(ts.isNotNull()).groupBy(F.col(spec.user).alias("userId"), ts.alias("ts")).agg(
        F.max(page.isin(*trouble)).alias("trouble"), F.max(page.isin(*doubt)).alias("doubt"), F.max(page == spec.cancel_event).alias("cancel"))
        .withColumn("bucket", F.floor(F.col("ts") / bucket_ms)))
    earlier = Window.partitionBy("userId", "bucket").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    doubts = events.withColumn("at", F.when(F.col("doubt"), F.struct("ts", F.max(F.when(F.col("trouble"), F.col("ts"))).over(earlier).alias("trouble_ts"))))
    inside = doubts.withColumn("last", F.max("at").over(earlier))

    before = Window.partitionBy("userId").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (doubts.groupBy("userId", "bucket").agg(F.max(F.when(F.col("trouble"), F.col("ts"))).alias("trouble"), F.max("at").alias("at"))
               .withColumn("trouble_before", F.max("trouble").over(before))
               .withColumn("whole", F.when(F.col("at").isNotNull(), F.struct("at.ts", F.coalesce("at.trouble_ts", "trouble_before").alias("trouble_ts"))))
               .select("userId", "bucket", "trouble_before", F.max("whole").over(before).alias("doubt_before")))
    path = F.when(F.col("last").isNotNull(), F.struct("last.ts", F.coalesce("last.trouble_ts", "trouble_before").alias("trouble_ts"))).otherwise(F.col("doubt_before"))
    return (inside.where("cancel").join(carried, ["userId", "bucket"]).withColumn("path", path)
            .select("userId", F.col("ts").alias("cancel_ts"), F.col("path.ts").alias("doubt_ts"), F.col("path.trouble_ts").alias("trouble_ts"))
            .where(F.col("cancel_ts") - F.col("trouble_ts") <= within_ms))


def survival_curve(clean: DataFrame, registration: str = "registration", spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Product-limit estimate of the share of accounts kept at each age in days: ``day, n_at_risk, n_cancelled, survival``.

    A user counts from their age at the first event to that at the first
    cancellation or, without one, at the last event.  So old accounts that
    enter the log late and users who are still subscribed bias nothing.  Users
    without a registration or a time, or seen before they registered, are left out.
    """
    ts = F.col(spec.ts)
    users = clean.groupBy(spec.user).agg(F.min(registration).alias("start"), F.min(ts).alias("first"), F.max(ts).alias("last"),
                                         F.min(F.when(page_is(spec.page, spec.cancel_event), ts)).alias("cancelled")).where("first >= start")

    def age(c: str):
        return F.expr(f"({c} - start) div {MS_PER_DAY}")

    moves = F.array(F.struct(age("first").alias("day"), F.lit(1).alias("enter"), F.lit(0).alias("leave"), F.lit(0).alias("cancel")),
                    F.struct(age("coalesce(cancelled, last)").alias("day"), F.lit(0).alias("enter"), F.lit(1).alias("leave"), flag(F.col("cancelled").isNotNull()).alias("cancel")))
    days = users.select(F.inline(moves)).groupBy("day").agg(*(F.sum(c).alias(c) for c in ("enter", "leave", "cancel")))
    by_day = Window.orderBy("day")  # one row for each day of age
    at_risk = F.sum("enter").over(by_day) - F.coalesce(F.sum("leave").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (days.withColumn("n_at_risk", at_risk).where("cancel > 0")
            .select("day", "n_at_risk", F.col("cancel").alias("n_cancelled"), F.product(1 - F.col("cancel") / F.col("n_at_risk")).over(by_day).alias("survival")))


def page_steps(clean: DataFrame, item: str = "itemInSession", spec: LogSpec = DEFAULT_SPEC, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """How often a session moves from one page to the next: ``page, next, n``.

    ``page`` is NULL for a session's start and ``next`` for its end.  Nothing
    after a session's first cancellation counts, and repeated rows count once.
    """
    session = ["user", "session"]
    visits = (clean.where(F.col(spec.ts).isNotNull())
              .select(F.col(spec.user).alias("user"), F.col(spec.session).alias("session"), F.col(spec.ts).alias("ts"), F.col(item).alias("item"), F.col(spec.page).alias("page"))
              .distinct().withColumn("bucket", F.floor(F.col("ts") / bucket_ms)).withColumn("cancel", page_is("page", spec.cancel_event)))
    inside = Window.partitionBy(*session, "bucket").orderBy("ts", "item", "page")
    visits = visits.select("*", F.lead("page").over(inside).alias("next"), F.row_number().over(inside).alias("place"),
                           F.coalesce(F.max("cancel").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)).alias("over"))
    # Only the ends of a bucket depend on other buckets.
    ends = visits.groupBy(*session, "bucket").agg(F.max("cancel").alias("cancel"), F.max(F.when(F.col("place") == 1, F.col("page"))).alias("first"),
                                                  F.max(F.when(F.col("next").isNull() & ~F.col("over"), F.struct("place", "page"))).alias("last"))
    buckets = Window.partitionBy(*session).orderBy("bucket")
    ends = ends.select("*", F.lead("first").over(buckets).alias("following"), F.row_number().over(buckets).alias("number"),
                       F.coalesce(F.max("cancel").over(buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)).alias("over"))
    # Buckets after a cancellation are taken out again; a session has few of them.
    late = ends.where("over").select(F.col("user").alias("u"), F.col("session").alias("s"), F.col("bucket").alias("b"))
    kept = visits.where(~F.col("over")).join(late, (F.col("user") == F.col("u")) & F.col("session").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")), "left_anti")
    within = kept.where(F.col("next").isNotNull() & ~F.col("cancel")).select("page", "next")
    across = ends.where(~F.col("over") & (F.col("last.page") != spec.cancel_event)).select("last.page", F.col("following").alias("next"))
    starts = ends.where("number = 1").select(F.lit(None).cast("string").alias("page"), F.col("first").alias("next"))
    return within.union(across).union(starts).groupBy("page", "next").agg(F.count(F.lit(1)).alias("n"))


def page_removal_effect(clean: DataFrame, spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Each page's part in cancellations: ``page, n_visits, cancel_chance, removal_effect``.

    A random visitor starts, moves and leaves as often as all sessions do (an
    absorbing Markov chain).  ``cancel_chance`` is their chance to cancel from
    the page on, ``removal_effect`` the share of all cancellations that would be
    lost if reaching the page ended the visit; NULL if nobody cancels.

    Spark counts the moves.  The linear system has one row for each kind of
    page, however long the log is.
    """
    steps = page_steps(clean, spec=spec).collect()
    pages = sorted({p for r in steps for p in (r["page"], r["next"]) if p is not None and p != spec.cancel_event})
    place = {None: 0} | {p: i for i, p in enumerate(pages, 1)}
    moves, cancels, leaves = np.zeros((len(place), len(place))), np.zeros(len(place)), np.zeros(len(place))
    for page, following, n in steps:
        if following == spec.cancel_event:
            cancels[place[page]] += n
        elif following is None:
            leaves[place[page]] += n
        else:
            moves[place[page], place[following]] += n
    total = np.maximum(moves.sum(axis=1) + cancels + leaves, 1)
    visits = np.linalg.inv(np.eye(len(place)) - moves / total[:, None])  # expected visits of each page from each page
    chance = visits @ (cancels / total)
    reached = visits[0] / visits.diagonal()
    rows = [(p, int(total[i]), float(chance[i]), float(reached[i] * chance[i] / chance[0]) if chance[0] > 0 else None) for p, i in place.items() if p is not None]
    return clean.sparkSession.createDataFrame(rows, "page string, n_visits long, cancel_chance double, removal_effect double")
