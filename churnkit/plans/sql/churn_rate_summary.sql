-- Users, churned users and churn rate of the clean log.
WITH u AS (
  SELECT userId, max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS label
  FROM listen_events WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId)
SELECT CAST(count(*) AS BIGINT) AS n_users, CAST(coalesce(sum(label), 0) AS BIGINT) AS n_churned,
  CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(label), 0) / count(*) END AS churn_rate
FROM u
