"""Account dimension jobs: the current account per user and its join to the
user feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import accounts, cleaning, features
from churnkit.plans.workspace import read_latest, write_table
from churnkit.sources import read_accounts, read_events


def latest_user_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the account export into the current-accounts table; return the table.

    The current table (newest run, if any) and the export are merged and each
    id keeps its newest version, so rows already applied change nothing,
    replays are harmless, and an export holding only changed accounts is
    enough.
    """
    export = read_accounts(spark, tables_dir).select("userId", *accounts.ACCOUNT_ORDER)
    current = read_latest(spark, tables_dir, "current_accounts")
    rows = export if current is None else export.unionByName(current)
    return write_table(spark, tables_dir, "current_accounts", accounts.latest_accounts(rows))


def attach_account_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User feature table with the current account's level, registration and location."""
    users = features.user_features(read_events(spark, tables_dir), fill=True)
    current = accounts.latest_accounts(read_accounts(spark, tables_dir))
    return accounts.attach_account_features(users, current)


def audit_payment_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, events whose logged payment level agrees with, or differs from, the account at that time."""
    clean = cleaning.clean_events(read_events(spark, tables_dir))
    return accounts.audit_levels(clean, read_accounts(spark, tables_dir))
