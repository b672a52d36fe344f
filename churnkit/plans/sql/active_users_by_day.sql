-- Distinct clean users per UTC day and in the 7 and 28 days that end with it.
WITH active AS (
  SELECT DISTINCT userId, make_timestamp(ts * 1000)::DATE AS d FROM listen_events WHERE userId <> '' AND ts IS NOT NULL),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM active)
SELECT day, count(DISTINCT userId) FILTER (d = day) AS users_1d,
  count(DISTINCT userId) FILTER (d > day - 7) AS users_7d, count(DISTINCT userId) AS users_28d
FROM days JOIN active ON d BETWEEN day - 27 AND day GROUP BY day
