-- Cancellation confirmation events of the clean log.
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId, CAST(1 AS INTEGER) AS churn
FROM listen_events WHERE userId IS NOT NULL AND userId <> '' AND page = 'Cancellation Confirmation'
