-- Clean log: events whose user id is neither NULL nor ''.
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId FROM listen_events WHERE userId IS NOT NULL AND userId <> ''
