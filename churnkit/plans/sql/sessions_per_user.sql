-- Distinct sessions per clean user, NULL counting as one.
SELECT userId, CAST(count(*) AS BIGINT) AS n_sessions FROM (
  SELECT DISTINCT userId, sessionId FROM listen_events WHERE userId IS NOT NULL AND userId <> '')
GROUP BY userId
