-- Churn rate of clean users by payment level at their latest event (ties to the greatest level).
WITH clean AS (SELECT * FROM listen_events WHERE userId IS NOT NULL AND userId <> ''),
lab AS (SELECT userId, max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS label
        FROM clean GROUP BY userId),
last AS (SELECT userId, level FROM (
  SELECT userId, level, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, level DESC NULLS LAST) AS rn
  FROM clean WHERE ts IS NOT NULL) WHERE rn = 1)
SELECT l.level, CAST(count(*) AS BIGINT) AS n_users, CAST(sum(lab.label) AS BIGINT) AS n_churned,
  sum(lab.label) / count(*) AS churn_rate
FROM lab LEFT JOIN last l ON l.userId = lab.userId GROUP BY l.level
