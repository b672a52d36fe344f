"""Exactly-once upsert output for streaming aggregates.

Update-mode results go through ``foreachBatch`` into an append-only change
log: each micro-batch appends its changed rows tagged with the batch id and
a per-attempt id, and then registers the attempt as complete.  A batch that is
replayed after a failure (same id, same rows) adds a second attempt; readers
keep one complete attempt per batch and, per key, the row of the latest batch.  Nothing is ever overwritten or deleted,
so a crash at any point leaves a readable table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.sources.tables import read_if_written


ATTEMPT_SCHEMA = "batch_id long, attempt string"


def attempts_path(path: str) -> str:
    """Where a change log registers its complete attempts."""
    return f"{path}_attempts"


def register_attempt(spark: SparkSession, path: str, batch_id: int, attempt: str) -> None:
    """Mark an attempt as complete; call only after all its rows are written."""
    (spark.createDataFrame([(batch_id, attempt)], ATTEMPT_SCHEMA).coalesce(1)
     .write.mode("append").parquet(attempts_path(path)))


class ChangelogSink:
    """``foreachBatch`` target that appends each batch's rows to a change log."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .withColumn("attempt", F.lit(attempt))
         .write.mode("append").parquet(self.path))
        register_attempt(batch.sparkSession, self.path, batch_id, attempt)


def changelog_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType()),
                                               T.StructField("attempt", T.StringType())])


def read_changelog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All change rows, one complete attempt per batch (the first by attempt id)."""
    log = read_if_written(spark, path, changelog_schema(schema))
    attempts = read_if_written(spark, attempts_path(path), ATTEMPT_SCHEMA)
    chosen = attempts.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return log.join(chosen, ["batch_id", "attempt"], "left_semi")


def latest_by_key(changes: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``batch_id`` (one aggregation)."""
    latest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in value_cols])).alias("_r")
    return changes.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in value_cols])
