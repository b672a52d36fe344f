"""Feed jobs: ingest the raw JSON-lines feed, spot late deliveries, infer its
schema, merge it into the event log exactly once and keep the user feature
table up to date.

The event log of a dataset is the given ``listen_events`` table plus the feed
events appended by ``merge_feed_into_log``.  Appends, the parsed feed batches
and the ledger of processed line ids are separate runs in the job workspace,
registered only once fully written, and written in the order
batch -> appended events -> ledger.  A stop at any point therefore loses
nothing (unledgered lines are parsed again) and repeats nothing (events
already in the log are never appended again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions import is_clean_user
from churnkit.operators import features
from churnkit.operators import feed as feed_ops
from churnkit.operators.feed import new_distinct_events
from churnkit.plans.workspace import (all_runs, dataset_dir, log_version, new_run, read_runs, register_run,
                                       write_table)
from churnkit.streaming.user_state import UserFeatureState
from churnkit.sources import read_events, read_feed_lines
from churnkit.spec import LOG_COLUMNS, LOG_SCHEMA, USER_TABLE_COLUMNS

BATCH_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("received", T.TimestampType()),
     T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
    + list(LOG_SCHEMA.fields) + [T.StructField("outcome", T.StringType())])
LEDGER_SCHEMA = T.StructType([T.StructField("line_id", T.LongType())])


def _parsed_batch(lines: DataFrame) -> DataFrame:
    """Parsed lines in one table: valid events and quarantined lines, by ``outcome``.

    The raw text is kept only for quarantined lines.
    """
    parsed = feed_ops.parse_lines(lines.select("line_id", "received", "line"))
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    return parsed.select(
        "line_id", "received", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason", *LOG_COLUMNS, status.alias("outcome"))


def _write_batch(spark: SparkSession, tables_dir: str, name: str, batch: DataFrame) -> DataFrame:
    return write_table(spark, tables_dir, name, batch, partition_by=["outcome"])


def ingest_listen_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the feed with the fixed log schema; write valid events and the quarantine.

    One pass writes both, partitioned by outcome; the valid events are returned.
    """
    batch = _write_batch(spark, tables_dir, "feed_ingest", _parsed_batch(read_feed_lines(spark, tables_dir)))
    return batch.where(F.col("outcome") == "valid").select("line_id", *LOG_COLUMNS)


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the feed and return its quarantine: every invalid line with its reason."""
    batch = _write_batch(spark, tables_dir, "feed_ingest", _parsed_batch(read_feed_lines(spark, tables_dir)))
    return batch.where(F.col("outcome") == "quarantine").select("line_id", "received", "line", "reason")


def late_feed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed events delivered more than a day after they happened."""
    parsed = feed_ops.parse_lines(read_feed_lines(spark, tables_dir))
    valid = feed_ops.valid_events(parsed, keep=("line_id", "received"))
    return feed_ops.late_events(valid)


def infer_feed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON type and presence of every top-level field, inferred from the lines."""
    return feed_ops.infer_schema(read_feed_lines(spark, tables_dir))


def appended_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed event appended so far; the stored log may have taken some of them in since."""
    return read_runs(spark, all_runs(spark, tables_dir, "feed_appended"), LOG_SCHEMA)


def merged_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log: the stored events plus the appended feed events that it doesn't hold itself by now."""
    base = read_events(spark, tables_dir).select(*LOG_COLUMNS)
    return base.unionByName(new_distinct_events(appended_events(spark, tables_dir), base))


def merge_feed_once(spark: SparkSession, tables_dir: str, record_ledger: bool = True) -> int:
    """Process feed lines not yet in the ledger; return the number of new lines.

    Zero means nothing arrived and nothing was written.  ``record_ledger=False``
    stops before the last step, leaving the state a stop at that point leaves.
    """
    ledger = read_runs(spark, all_runs(spark, tables_dir, "feed_ledger"), LEDGER_SCHEMA)
    lines = read_feed_lines(spark, tables_dir)
    fresh = lines.join(ledger, "line_id", "left_anti")
    if fresh.isEmpty():
        return 0
    batch = _write_batch(spark, tables_dir, "feed_batch", _parsed_batch(fresh))
    valid = batch.where(F.col("outcome") == "valid").select(*LOG_COLUMNS)
    known = read_events(spark, tables_dir).select(*LOG_COLUMNS).unionByName(appended_events(spark, tables_dir))
    added = new_distinct_events(valid, known)
    path = new_run(spark, tables_dir, "feed_appended")
    added.write.mode("errorifexists").parquet(path)
    register_run(spark, tables_dir, "feed_appended", path)
    if record_ledger:
        write_table(spark, tables_dir, "feed_ledger", batch.select("line_id"))
    return batch.count()


def merge_feed_into_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the feed's new valid events to the log exactly once; return the merged log."""
    merge_feed_once(spark, tables_dir)
    return merged_log(spark, tables_dir)


def state_name(version: str) -> str:
    """Name of the user feature table that belongs to one version of the stored log."""
    return f"user_features_state-{version}"


def _state_run(spark: SparkSession, tables_dir: str, name: str) -> tuple[DataFrame | None, list[str]]:
    runs = all_runs(spark, tables_dir, name)
    if not runs:
        return None, []
    path = runs[-1]
    covered = [r["path"] for r in spark.read.parquet(f"{path}/covered").collect()]
    return spark.read.parquet(f"{path}/table"), covered


def _write_state(spark: SparkSession, tables_dir: str, name: str, table: DataFrame,
                 covered: list[str]) -> DataFrame:
    path = new_run(spark, tables_dir, name)
    table.write.mode("errorifexists").parquet(f"{path}/table")
    spark.createDataFrame([(p,) for p in covered], "path string").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{path}/covered")
    register_run(spark, tables_dir, name, path)
    return spark.read.parquet(f"{path}/table")


def upsert_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the user feature table up to date with the appended feed events.

    The stored log is summarised once into per-session partial aggregates and
    gender counts.  A refresh then recomputes only the users found in feed
    runs not yet applied, from their session partials plus their appended
    events, inserts new users and keeps everyone else.  The gender index is
    refit from the counts and reapplied to every row, since a shift in counts
    can renumber it.  When every appended run is already applied, nothing is
    written.  When the stored log itself has changed, the table starts anew
    from a summary of the log as it is.
    """
    version = log_version(spark, tables_dir)
    name = state_name(version)
    base = UserFeatureState(spark, dataset_dir(spark, tables_dir, "refresh_base", version),
                            read_events(spark, tables_dir))
    base.ensure_base()
    base_run = base.base_run()
    state, covered = _state_run(spark, tables_dir, name)
    if state is None:
        state = _write_state(spark, tables_dir, name, spark.read.parquet(f"{base_run}/features"), [])
        covered = []
    appended = all_runs(spark, tables_dir, "feed_appended")
    pending = [p for p in appended if p not in covered]
    if not pending:
        return state.select(*USER_TABLE_COLUMNS)
    new_events = new_distinct_events(read_runs(spark, appended, LOG_SCHEMA), read_events(spark, tables_dir)).where(is_clean_user("userId"))
    touched = (read_runs(spark, pending, LOG_SCHEMA).where(is_clean_user("userId"))
               .select("userId").distinct())
    counts = spark.read.parquet(f"{base_run}/gender_counts").unionByName(
        new_events.groupBy("gender").agg(F.count(F.lit(1)).alias("n_events")))
    index = features.index_from_counts(counts)
    partials = (spark.read.parquet(f"{base_run}/partials").join(touched, "userId", "left_semi")
                .unionByName(features.session_partials(new_events.join(touched, "userId", "left_semi"))))
    fresh = features.features_from_partials(features.merge_partials(partials), index)
    kept = state.join(touched, "userId", "left_anti")
    table = features.attach_gender_index(kept.drop("gender_dum"), index) \
        .select(*USER_TABLE_COLUMNS, "gender").unionByName(fresh)
    return _write_state(spark, tables_dir, name, table, appended).select(*USER_TABLE_COLUMNS)


def refresh_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into the log, then upsert changed and new users' features."""
    merge_feed_once(spark, tables_dir)
    return upsert_user_features(spark, tables_dir)
