-- Each clean event against the newest account version not after it (ties: greatest remaining columns).
WITH versions AS (
  SELECT * FROM user_accounts QUALIFY row_number() OVER (PARTITION BY userId, updated_at ORDER BY
    firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, location DESC NULLS LAST,
    registration DESC NULLS LAST, level DESC NULLS LAST) = 1),
events AS (SELECT userId, ts, level FROM listen_events WHERE userId <> ''),
judged AS (
  SELECT e.userId, e.ts, e.level, v.userId IS NOT NULL AS known, coalesce(e.level = v.level, false) AS agrees
  FROM events e ASOF LEFT JOIN (SELECT userId, epoch_us(updated_at) AS since, level FROM versions) v
    ON e.userId = v.userId AND e.ts * 1000 >= v.since)
SELECT userId, count(*) AS n_events, count(*) FILTER (NOT known) AS n_unknown,
  count(*) FILTER (known AND agrees) AS n_agree, count(*) FILTER (known AND NOT agrees) AS n_differ,
  min(ts) FILTER (known AND NOT agrees) AS first_differ_ts
FROM judged GROUP BY userId
