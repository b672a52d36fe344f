"""Keep the user feature table (and churn scores) current from a feed stream.

The state is kept as mergeable per-session partial aggregates rather than as
raw events, so a micro-batch recomputes only the users it touches, from their
session rows plus the feed events appended for them:

* ``base`` (written once): session partials, gender counts, features and
  optionally scores of the stored log;
* ``appended``: each new distinct feed event, appended once (events equal to
  a stored or earlier appended event are skipped);
* ``features`` / ``scores``: change logs of recomputed users;
* ``index``: the gender index after each batch.  When the index changes every
  user is rewritten, since gender numbers may shift for everyone.

Each step is idempotent, so a replayed micro-batch (same id after a failure)
yields the same final rows.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions import is_clean_user
from churnkit.ml import training
from churnkit.operators import features
from churnkit.operators.feed import new_distinct_events
from churnkit.sources.tables import read_if_written
from churnkit.spec import LOG_COLUMNS, LOG_SCHEMA, USER_TABLE_COLUMNS
from churnkit.streaming.sinks import changelog_schema, latest_by_key, read_changelog, register_attempt

FEATURE_VALUE_COLUMNS = tuple(c for c in USER_TABLE_COLUMNS if c != "userId") + ("gender",)
SCORE_VALUE_COLUMNS = ("label", "probability", "prediction")


class UserFeatureState:
    """Folders and views of one stream's user feature state."""

    def __init__(self, spark: SparkSession, folder: str, base_events: DataFrame,
                 model: PipelineModel | None = None):
        self.spark = spark
        self.folder = folder
        self.base_events = base_events.select(*LOG_COLUMNS)
        self.model = model

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    # Base snapshot -------------------------------------------------------
    def ensure_base(self) -> None:
        """Write the base snapshot unless a complete one exists."""
        marker = self.path("base/complete")
        if not read_if_written(self.spark, marker, "value string").isEmpty():
            return
        run = f"{self.path('base')}/run={uuid.uuid4().hex}"
        clean = self.base_events.where(is_clean_user("userId"))
        features.session_partials(clean).write.parquet(f"{run}/partials")
        features.gender_index(clean).select("gender", "n_events").write.parquet(f"{run}/gender_counts")
        base = self.spark.read.parquet(f"{run}/partials")
        counts = self.spark.read.parquet(f"{run}/gender_counts")
        table = features.features_from_partials(base, features.index_from_counts(counts))
        table.write.parquet(f"{run}/features")
        if self.model is not None:
            training.score(self.model, self.spark.read.parquet(f"{run}/features")) \
                .write.parquet(f"{run}/scores")
        self.spark.createDataFrame([(run,)], "value string").coalesce(1).write.parquet(marker)

    def base_run(self) -> str:
        return self.spark.read.parquet(self.path("base/complete")).collect()[0]["value"]

    # Views ----------------------------------------------------------------
    def appended(self) -> DataFrame:
        return read_if_written(self.spark, self.path("appended"), changelog_schema(LOG_SCHEMA))

    def merged_log(self) -> DataFrame:
        return self.base_events.unionByName(self.appended().select(*LOG_COLUMNS))

    def gender_index(self) -> DataFrame:
        base = self.spark.read.parquet(f"{self.base_run()}/gender_counts")
        new = (self.appended().where(is_clean_user("userId"))
               .groupBy("gender").agg(F.count(F.lit(1)).alias("n_events")))
        return features.index_from_counts(base.unionByName(new))

    def features(self) -> DataFrame:
        """Current user table: the latest row of each user."""
        base = self.spark.read.parquet(f"{self.base_run()}/features")
        changes = read_changelog(self.spark, self.path("features"), base.schema)
        rows = base.withColumn("batch_id", F.lit(-1).cast("bigint")).unionByName(
            changes.drop("attempt"))
        return latest_by_key(rows, ["userId"], FEATURE_VALUE_COLUMNS).select(*USER_TABLE_COLUMNS)

    def scores(self) -> DataFrame:
        base = self.spark.read.parquet(f"{self.base_run()}/scores")
        changes = read_changelog(self.spark, self.path("scores"), base.schema)
        rows = base.withColumn("batch_id", F.lit(-1).cast("bigint")).unionByName(
            changes.drop("attempt"))
        return latest_by_key(rows, ["userId"], SCORE_VALUE_COLUMNS)

    # Micro-batch ------------------------------------------------------------
    def _append(self, df: DataFrame, name: str, batch_id: int, attempt: str) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(self.path(name)))
        register_attempt(self.spark, self.path(name), batch_id, attempt)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` target: merge the batch's valid events and upsert users."""
        attempt = uuid.uuid4().hex
        # Stored once, so that the lines are parsed once for all the steps below.
        received = f"{self.path('received')}/batch={batch_id}-{attempt}"
        batch.select(*LOG_COLUMNS).write.parquet(received)
        candidates = self.spark.read.schema(LOG_SCHEMA).parquet(received)
        added = new_distinct_events(candidates, self.merged_log())
        self._append(added, "appended", batch_id, attempt)

        index = self.gender_index().checkpoint()
        previous = read_changelog(self.spark, self.path("index"), index.schema) \
            .where(F.col("batch_id") < batch_id)
        last = previous.agg(F.max("batch_id")).collect()[0][0]
        if last is None:
            base_counts = self.spark.read.parquet(f"{self.base_run()}/gender_counts")
            before_rows = features.index_from_counts(base_counts).collect()
        else:
            before_rows = previous.where(F.col("batch_id") == last).collect()
        before = {(r["gender"], r["gender_index"]) for r in before_rows}
        after = {(r["gender"], r["gender_index"]) for r in index.collect()}
        self._append(index, "index", batch_id, attempt)

        base_partials = self.spark.read.parquet(f"{self.base_run()}/partials")
        appended_clean = self.appended().select(*LOG_COLUMNS).where(is_clean_user("userId"))
        if after != before:
            touched = base_partials.select("userId").unionByName(
                appended_clean.select("userId")).distinct()
        else:
            touched = candidates.where(is_clean_user("userId")).select("userId").distinct()
        partials = base_partials.join(touched, "userId", "left_semi").unionByName(
            features.session_partials(appended_clean.join(touched, "userId", "left_semi")))
        table = features.features_from_partials(features.merge_partials(partials), index).checkpoint()
        self._append(table, "features", batch_id, attempt)
        if self.model is not None:
            self._append(training.score(self.model, table), "scores", batch_id, attempt)
