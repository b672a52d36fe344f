"""Account dimension: current account per user from an account change export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions import first_ms_from

ACCOUNT_ORDER = ("updated_at", "firstName", "lastName", "gender", "location", "registration", "level")


def latest_accounts(accounts: DataFrame, key: str = "userId") -> DataFrame:
    """One row per account id: the version with the greatest ``updated_at``.

    Ties on ``updated_at`` go to the greatest row by the remaining columns
    (NULL lowest, strings by code point), so the result does not depend on
    row order.  A single ``max(struct)`` aggregation: partial aggregates
    combine map-side, so an id with many versions never gathers in one task.
    """
    latest = F.max(F.struct(*[F.col(c) for c in ACCOUNT_ORDER])).alias("_row")
    return (accounts.groupBy(key).agg(latest)
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in ACCOUNT_ORDER]))


def attach_account_features(users: DataFrame, current: DataFrame, key: str = "userId") -> DataFrame:
    """Left-join users to their current account's level, registration and location."""
    acc = current.select(
        F.col(key).alias("_acc_key"),
        F.col("level").alias("account_level"),
        F.col("registration").alias("account_registration"),
        F.col("location").alias("account_location"))
    return (users.join(acc, users[key] == acc["_acc_key"], "left").drop("_acc_key"))


def audit_levels(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per user, compare each event's payment level with the account version in force at its time.

    Each version holds from its ``updated_at`` until the user's next one, so an
    event meets at most one version and the join adds no rows.  ``n_unknown``
    counts events without a version in force; an event without a level differs.
    """
    rest = [F.col(c) for c in ACCOUNT_ORDER if c != "updated_at"]
    versions = (accounts.groupBy("userId", "updated_at").agg(F.max(F.struct(*rest)).getField("level").alias("_level"))
                .select(F.col("userId").alias("_user"), first_ms_from("updated_at").alias("_from"), "_level",
                        F.lead(first_ms_from("updated_at")).over(Window.partitionBy("userId").orderBy("updated_at"))
                        .alias("_until")))
    ts = F.col("ts")
    in_force = ((F.col("userId") == F.col("_user")) & (ts >= F.col("_from"))
                & (F.col("_until").isNull() | (ts < F.col("_until"))))
    known = F.col("_user").isNotNull()
    agrees = F.coalesce(F.col("level") == F.col("_level"), F.lit(False))
    return (clean.select("userId", "ts", "level").join(versions, in_force, "left").groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(~known).alias("n_unknown"),
        F.count_if(known & agrees).alias("n_agree"), F.count_if(known & ~agrees).alias("n_differ"),
        F.min(F.when(known & ~agrees, ts)).alias("first_differ_ts")))
