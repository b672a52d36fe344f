-- Product-limit estimate by age in days; users count from their first event's age to their cancellation's or last event's.
WITH u AS (
  SELECT min(registration) AS start, min(ts) AS first, max(ts) AS last,
    min(ts) FILTER (WHERE page = 'Cancellation Confirmation') AS cancelled
  FROM listen_events WHERE userId <> '' GROUP BY userId),
w AS (
  SELECT (first - start) // 86400000 AS enters, (coalesce(cancelled, last) - start) // 86400000 AS leaves, cancelled IS NOT NULL AS cancels
  FROM u WHERE first >= start),
d AS (SELECT leaves AS day, count(*) AS n_cancelled FROM w WHERE cancels GROUP BY ALL),
r AS (SELECT day, count(*) AS n_at_risk, any_value(n_cancelled) AS n_cancelled FROM d JOIN w ON day BETWEEN enters AND leaves GROUP BY day)
SELECT day, n_at_risk, n_cancelled, product(1 - n_cancelled / n_at_risk) OVER (ORDER BY day) AS survival FROM r
