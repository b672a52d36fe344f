"""Structured Streaming over the raw JSON-lines feed: continuous ingest with a
quarantine, cancellation alerts, hourly listening, running user activity, and
a user feature table and churn scores kept current as events arrive."""
