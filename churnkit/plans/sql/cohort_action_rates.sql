-- Per churn label and page: events per user and per active day of the cohort.
WITH clean AS (SELECT * FROM listen_events WHERE userId IS NOT NULL AND userId <> ''),
u AS (SELECT userId, max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS label,
        count(DISTINCT CAST(epoch_ms(ts) AS DATE)) AS active_days FROM clean GROUP BY userId),
c AS (SELECT label, count(*) AS n_users, sum(active_days) AS days FROM u GROUP BY label),
p AS (SELECT u.label, clean.page, count(*) AS n_events FROM clean JOIN u ON u.userId = clean.userId GROUP BY 1, 2)
SELECT CAST(p.label AS INTEGER) AS label, p.page, CAST(c.n_users AS BIGINT) AS n_users,
  CAST(p.n_events AS BIGINT) AS n_events, p.n_events / c.n_users AS events_per_user,
  CASE WHEN c.days = 0 THEN NULL ELSE p.n_events / c.days END AS events_per_active_day
FROM p JOIN c ON p.label = c.label
