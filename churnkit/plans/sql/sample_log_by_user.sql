-- Clean rows of users whose md5 bucket (seed 42) is below 10.
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId FROM listen_events
WHERE userId IS NOT NULL AND userId <> ''
  AND CAST(('0x' || substr(md5('42:' || userId), 1, 8)) AS BIGINT) % 100 < 10
