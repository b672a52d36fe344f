-- Cancellations after trouble and then doubt, with the latest doubt and the latest trouble before it, within 7 days.
WITH e AS (SELECT DISTINCT userId, ts, page FROM listen_events WHERE userId <> '' AND ts IS NOT NULL),
d AS (
  SELECT c.userId, c.ts AS cancel_ts, max(e.ts) AS doubt_ts
  FROM e AS c JOIN e ON e.userId = c.userId AND e.ts < c.ts AND e.page IN ('Help', 'Downgrade')
  WHERE c.page = 'Cancellation Confirmation' GROUP BY ALL)
SELECT d.userId, cancel_ts, doubt_ts, max(e.ts) AS trouble_ts
FROM d JOIN e ON e.userId = d.userId AND e.ts < doubt_ts AND e.page IN ('Error', 'Thumbs Down', 'Roll Advert')
GROUP BY ALL HAVING cancel_ts - max(e.ts) <= 604800000
