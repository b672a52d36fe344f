-- Per clean user: level changes between consecutive events ordered by ts, then level.
WITH e AS (
  SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev,
    row_number() OVER (PARTITION BY userId ORDER BY ts, level) AS rn_first,
    row_number() OVER (PARTITION BY userId ORDER BY ts DESC, level DESC) AS rn_last
  FROM listen_events
  WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL AND level IS NOT NULL)
SELECT userId,
  CAST(count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS BIGINT) AS n_upgrades,
  CAST(count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS BIGINT) AS n_downgrades,
  max(level) FILTER (WHERE rn_first = 1) AS first_level,
  max(level) FILTER (WHERE rn_last = 1) AS last_level
FROM e GROUP BY userId
