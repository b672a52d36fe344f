"""Alerts for users of the feed who fall silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions import is_clean_user
from churnkit.operators.feed import parse_lines
from churnkit.spec import MS_PER_DAY
from churnkit.streaming.sinks import ChangelogSink, read_changelog

SEEN_SCHEMA = "userId string, last_ts long, received_ms long"
ALERT_SCHEMA = "userId string, last_ts long"


class SilenceWatch:
    """``foreachBatch`` target that notes when users were last active and alerts once for each silence.

    The clock is the newest arrival of any line, so silence is noticed as long
    as anybody sends something.  Each micro-batch appends one row per user seen
    in it (and one for all other lines) to the ``seen`` change log, then the new
    silences to ``alerts``.  A batch that is run again after a failure finds
    the same silences, and readers take one attempt of each batch.
    """

    def __init__(self, folder: str, after_ms: int = 2 * MS_PER_DAY):
        self.folder, self.after_ms = folder, after_ms

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        parsed = parse_lines(lines.select("line_id", "received", "line"))
        user = F.when(F.col("reason").isNull() & is_clean_user("userId"), F.col("userId"))
        seen = parsed.groupBy(user.alias("userId")).agg(F.max("ts").alias("last_ts"), F.max(F.unix_millis("received")).alias("received_ms"))
        ChangelogSink(f"{self.folder}/seen")(seen, batch_id)
        before = self.alerts(spark).where(F.col("batch_id") < batch_id).select("userId", "last_ts")
        new = self.silent_users(spark).select("userId", "last_ts").join(before, ["userId", "last_ts"], "left_anti")
        ChangelogSink(f"{self.folder}/alerts")(new, batch_id)

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Every alert: ``userId, last_ts`` and the micro-batch that gave it."""
        return read_changelog(spark, f"{self.folder}/alerts", spark.createDataFrame([], ALERT_SCHEMA).schema)

    def silent_users(self, spark: SparkSession) -> DataFrame:
        """``userId, last_ts, silent_ms`` of the users who are silent now."""
        seen = read_changelog(spark, f"{self.folder}/seen", spark.createDataFrame([], SEEN_SCHEMA).schema)
        now = seen.agg(F.max("received_ms")).first()[0]
        silent = F.lit(now).cast("long") - F.col("last_ts")
        return (seen.where(F.col("userId").isNotNull()).groupBy("userId").agg(F.max("last_ts").alias("last_ts"))
                .withColumn("silent_ms", silent).where(F.col("silent_ms") > self.after_ms))
