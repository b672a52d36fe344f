"""Copies of the tables without personal details, to share or to work on elsewhere."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions import is_clean_user
from churnkit.plans.workspace import dataset_dir, output_root, write_table
from churnkit.sources import read_accounts, read_events, read_table
from churnkit.sources.tables import read_if_written

PERSONAL_COLUMNS = ("firstName", "lastName", "location", "userAgent")
_SECRET_SCHEMA = "secret string"


def pseudonym(user: Column, secret: str) -> Column:
    """Keyed SHA-256 of an id, hashed twice so that nobody can extend it; NULL and '' stay."""
    inner = F.sha2(F.concat(F.lit(secret), user), 256)
    return F.when(is_clean_user(user), F.sha2(F.concat(F.lit(secret), inner), 256)).otherwise(user)


def dataset_secret(spark: SparkSession, tables_dir: str) -> str:
    """The dataset's secret, drawn on first use and kept in ``<spark.checkpoint.dir>/secrets``, away from all tables.

    Of two secrets drawn at once, all later runs use the smaller.
    """
    path = os.path.join(output_root(spark), "secrets", os.path.basename(dataset_dir(spark, tables_dir)))
    kept = read_if_written(spark, path, _SECRET_SCHEMA)
    if kept.isEmpty():
        spark.createDataFrame([(secrets.token_hex(32),)], _SECRET_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        kept = read_if_written(spark, path, _SECRET_SCHEMA)
    return kept.agg(F.min("secret")).first()[0]


def pseudonymous_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log, the accounts and the past scores without personal details; return the log.

    Equal ids get equal pseudonyms in all three tables and on every run, so
    churn features and models come out the same.
    """
    secret = dataset_secret(spark, tables_dir)

    def copy(df: DataFrame, name: str) -> DataFrame:
        return write_table(spark, tables_dir, f"pseudonymous_{name}", df.drop(*PERSONAL_COLUMNS).withColumn("userId", pseudonym(F.col("userId"), secret)))

    copy(read_accounts(spark, tables_dir), "user_accounts")
    copy(read_table(spark, tables_dir, "churn_scores"), "churn_scores")
    return copy(read_events(spark, tables_dir), "listen_events")
