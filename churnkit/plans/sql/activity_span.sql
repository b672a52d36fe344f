-- First and last event time per clean user.
SELECT userId, min(ts) AS first_ts, max(ts) AS last_ts
FROM listen_events WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId
