-- Per churned clean user: first Downgrade visit (if at or before the first cancellation) and the lead time.
WITH clean AS (SELECT * FROM listen_events WHERE userId IS NOT NULL AND userId <> ''),
u AS (
  SELECT userId, min(ts) FILTER (WHERE page = 'Downgrade') AS dg,
    min(ts) FILTER (WHERE page = 'Cancellation Confirmation') AS first_cancel_ts
  FROM clean GROUP BY userId),
f AS (
  SELECT userId, CASE WHEN dg <= first_cancel_ts THEN dg END AS first_downgrade_ts, first_cancel_ts
  FROM u WHERE first_cancel_ts IS NOT NULL)
SELECT userId, first_downgrade_ts, first_cancel_ts,
  CAST(date_diff('day', CAST(epoch_ms(first_downgrade_ts) AS DATE), CAST(epoch_ms(first_cancel_ts) AS DATE)) AS INTEGER) AS lead_days,
  CAST(first_cancel_ts - first_downgrade_ts AS BIGINT) AS lead_ms
FROM f
