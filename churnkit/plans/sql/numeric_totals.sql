-- Exact sums of the clean log's numeric columns and the number of cancellation events.
SELECT CAST(sum(itemInSession) AS DECIMAL(38,0)) AS sum_item_in_session,
  sum(length) FILTER (WHERE NOT isnan(length)) AS sum_length,
  CAST(sum(registration) AS DECIMAL(38,0)) AS sum_registration,
  CAST(sum(sessionId) AS DECIMAL(38,0)) AS sum_session_id,
  CAST(sum(status) AS DECIMAL(38,0)) AS sum_status,
  CAST(sum(ts) AS DECIMAL(38,0)) AS sum_ts,
  CAST(count(*) FILTER (WHERE page = 'Cancellation Confirmation') AS BIGINT) AS n_churn_events
FROM listen_events WHERE userId IS NOT NULL AND userId <> ''
