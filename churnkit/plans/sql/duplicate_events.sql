-- Groups of fully equal rows with at least two copies.
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId, CAST(count(*) AS BIGINT) AS n_copies FROM listen_events
GROUP BY ALL HAVING count(*) > 1
