-- Downgrade events of the uncleaned log.
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId, CAST(1 AS INTEGER) AS downgrade FROM listen_events WHERE page = 'Downgrade'
