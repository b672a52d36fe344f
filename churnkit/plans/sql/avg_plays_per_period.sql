-- Mean plays per (user, subscription period) of the raw log.
WITH p AS (
  SELECT userId, page,
    sum(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) OVER (
      PARTITION BY userId ORDER BY ts DESC NULLS LAST
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM listen_events WHERE page IN ('NextSong', 'Cancellation Confirmation'))
SELECT avg(n) AS avg_plays FROM (SELECT userId, period, count(*) AS n FROM p WHERE page = 'NextSong' GROUP BY 1, 2) q
