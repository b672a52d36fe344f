-- User 100's first ten clean events by ts (NULL first), ties by the other output columns.
SELECT artist, itemInSession, length, level, page, sessionId,
  CAST(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END AS INTEGER) AS churn, ts
FROM listen_events WHERE userId = '100'
ORDER BY ts ASC NULLS FIRST, artist ASC NULLS FIRST, itemInSession ASC NULLS FIRST, length ASC NULLS FIRST,
  level ASC NULLS FIRST, page ASC NULLS FIRST, sessionId ASC NULLS FIRST, churn ASC NULLS FIRST
LIMIT 10
