-- Users of one registration week still active in each later week (weeks start on Monday, UTC).
WITH events AS (
  SELECT userId, date_trunc('week', make_timestamp(ts * 1000))::DATE AS active,
    date_trunc('week', make_timestamp(min(registration) OVER (PARTITION BY userId) * 1000))::DATE AS cohort_week
  FROM listen_events WHERE userId <> ''),
cohorts AS (SELECT cohort_week, count(DISTINCT userId) AS cohort_users FROM events GROUP BY cohort_week)
SELECT cohort_week, (active - cohort_week) // 7 AS week, any_value(cohort_users) AS cohort_users, count(DISTINCT userId) AS n_active,
  count(DISTINCT userId) / any_value(cohort_users) AS retention
FROM events JOIN cohorts USING (cohort_week) WHERE active >= cohort_week GROUP BY 1, 2
