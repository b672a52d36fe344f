-- Clean log plus the churn flag on cancellation confirmations.
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId, CAST(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END AS INTEGER) AS churn
FROM listen_events WHERE userId IS NOT NULL AND userId <> ''
