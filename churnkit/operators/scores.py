"""Monitor past churn scores: how their distribution moves from run to run, and
how well they ranked the users who then cancelled.

A scoring run can hold every user of the service, so nothing here sorts a run
in one task: scores are first counted per distinct value, and running totals
are taken inside narrow ranges of the score plus a small table of range sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions import first_ms_from, on_page, utc_day_number
from churnkit.spec import DEFAULT_SPEC, MS_PER_DAY, LogSpec


def usable_scores(scores: DataFrame) -> DataFrame:
    """One ``(run_at, userId, probability)`` row per user and run.

    Values that are NULL, NaN or outside [0, 1] are left out first; of the
    rest, the user's row with the greatest ``score_id`` counts.
    """
    p = F.col("probability")
    return (scores.where(p.between(0.0, 1.0) & ~F.isnan(p)).groupBy("run_at", "userId")
            .agg(F.max_by("probability", "score_id").alias("probability")))


def running_totals(values: DataFrame, key: str, value: str, columns: Sequence[str],
                   ranges: int = 10_000) -> DataFrame:
    """Add ``<column>_to``: the sum of ``column`` over the key's rows with ``value`` up to the row's own.

    ``value`` lies in [0, 1] and is cut into ``ranges`` equal parts.  One window
    runs inside each part, another over the sums of a key's parts.
    """
    cut = values.withColumn("_part", F.floor(F.col(value) * ranges))
    inside = Window.partitionBy(key, "_part").orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy(key, "_part").agg(*[F.sum(c).alias(c) for c in columns])
    before = sums.select(key, "_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before")
                                         for c in columns])
    return (cut.select("*", *[F.sum(c).over(inside).alias(f"_{c}_inside") for c in columns])
            .join(before, [key, "_part"])
            .select(*values.columns, *[(F.col(f"_{c}_inside") + F.col(f"_{c}_before")).alias(f"{c}_to")
                                       for c in columns]))


def score_drift(scores: DataFrame) -> DataFrame:
    """Per run: users, mean, counts by tenth, and the shift from the run before.

    The shift is the greatest difference between the two runs' cumulative
    shares (the two-sample Kolmogorov-Smirnov distance); it is NULL for the
    first run.
    """
    values = usable_scores(scores).groupBy("run_at", "probability").agg(F.count(F.lit(1)).alias("n"))
    p, n = F.col("probability"), F.col("n")
    tenths = [F.sum(F.when((p >= i / 10) & ((p < (i + 1) / 10) | F.lit(i == 9)), n).otherwise(0)) for i in range(10)]
    by_time = Window.orderBy("run_at")  # one row per run
    runs = (values.groupBy("run_at").agg(
        F.sum(n).alias("n_users"), (F.sum(p * n) / F.sum(n)).alias("mean_probability"),
        F.array(*tenths).alias("by_tenth"))
        .withColumn("previous_run_at", F.lag("run_at").over(by_time))
        .withColumn("_n_previous", F.lag("n_users").over(by_time)))
    own = values.select("run_at", "probability", n.alias("own"), F.lit(0).cast("bigint").alias("previous"))
    followed = runs.select(F.col("run_at").alias("_run"), F.col("previous_run_at").alias("_previous"))
    previous = (values.join(followed, F.col("run_at") == F.col("_previous"))
                .select(F.col("_run").alias("run_at"), "probability", F.lit(0).cast("bigint").alias("own"),
                        n.alias("previous")))
    both = running_totals(own.unionByName(previous), "run_at", "probability", ["own", "previous"])
    sizes = runs.select("run_at", "n_users", "_n_previous")
    gap = F.abs(F.col("own_to") / F.col("n_users") - F.col("previous_to") / F.col("_n_previous"))
    shifts = both.join(sizes, "run_at").groupBy("run_at").agg(F.max(gap).alias("shift"))
    return runs.join(shifts, "run_at").select(
        "run_at", "n_users", "mean_probability", "by_tenth", "previous_run_at", "shift")


def backtest_scores(scores: DataFrame, events: DataFrame, days: int = 14,
                    spec: LogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per run whose ``days`` are over: who cancelled within them and how well the scores ranked them.

    ``auc`` is the share of (cancelled, not cancelled) pairs in which the
    cancelled user has the higher score, equal scores counting half.  Each
    cancellation is first matched to the few runs it can belong to by day, so
    the scores are joined once, on run and user.
    """
    horizon = days * MS_PER_DAY
    log_end = events.agg(F.max(spec.ts)).scalar()
    usable = usable_scores(scores)
    start = first_ms_from("run_at")
    runs = (usable.select("run_at").distinct().where(start + horizon <= log_end)
            .select("run_at", start.alias("_start"), utc_day_number(start).alias("_day")))
    day = utc_day_number(spec.ts)
    cancelled = (events.where(on_page(spec.page, spec.cancel_event) & F.col(spec.ts).isNotNull())
                 .select(F.col(spec.user).alias("userId"), F.col(spec.ts).alias("_ts"),
                         F.explode(F.sequence(day - days, day)).alias("_day"))
                 .join(runs, "_day")
                 .where((F.col("_ts") >= F.col("_start")) & (F.col("_ts") < F.col("_start") + horizon))
                 .select("run_at", "userId").distinct().withColumn("_cancelled", F.lit(1)))
    values = (usable.join(runs.select("run_at"), "run_at", "left_semi")
              .join(cancelled, ["run_at", "userId"], "left")
              .groupBy("run_at", "probability")
              .agg(F.count("_cancelled").alias("gone"), F.count_if(F.col("_cancelled").isNull()).alias("stayed")))
    ranked = running_totals(values, "run_at", "probability", ["stayed"])
    won = F.col("gone") * (F.col("stayed_to") - F.col("stayed") / 2)
    n = F.col("gone") + F.col("stayed")
    return (ranked.groupBy("run_at").agg(
        F.sum(n).alias("n_users"), F.sum("gone").alias("n_cancelled"),
        (F.sum(F.col("probability") * n) / F.sum(n)).alias("mean_probability"),
        (F.sum("gone") / F.sum(n)).alias("cancel_rate"),
        F.try_divide(F.sum(won), F.sum("gone").cast("double") * F.sum("stayed")).alias("auc")))
