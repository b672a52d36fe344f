-- Per clean user and page: events and events per distinct active UTC date.
WITH clean AS (SELECT * FROM listen_events WHERE userId IS NOT NULL AND userId <> ''),
d AS (SELECT userId, count(DISTINCT CAST(epoch_ms(ts) AS DATE)) AS active_days FROM clean GROUP BY userId),
p AS (SELECT userId, page, count(*) AS n_events FROM clean GROUP BY userId, page)
SELECT p.userId, p.page, CAST(p.n_events AS BIGINT) AS n_events, CAST(d.active_days AS BIGINT) AS active_days,
  CASE WHEN d.active_days = 0 THEN NULL ELSE p.n_events / d.active_days END AS events_per_day
FROM p JOIN d ON p.userId = d.userId
