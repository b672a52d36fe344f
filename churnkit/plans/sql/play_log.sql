-- Clean plays with their UTC hour of day.
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour
FROM listen_events WHERE userId IS NOT NULL AND userId <> '' AND page = 'NextSong'
