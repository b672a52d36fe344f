"""Readers for the activity log, the raw JSON-lines feed and the account export."""

from churnkit.sources.tables import read_table, read_events, read_accounts, read_feed_lines

__all__ = ["read_table", "read_events", "read_accounts", "read_feed_lines"]
