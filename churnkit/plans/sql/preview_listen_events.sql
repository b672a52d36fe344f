-- First five rows by ts, then every other column, ascending with NULLs last.
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId FROM listen_events
ORDER BY ts ASC NULLS LAST, artist ASC NULLS LAST, auth ASC NULLS LAST, firstName ASC NULLS LAST,
  gender ASC NULLS LAST, itemInSession ASC NULLS LAST, lastName ASC NULLS LAST, length ASC NULLS LAST,
  level ASC NULLS LAST, location ASC NULLS LAST, method ASC NULLS LAST, page ASC NULLS LAST,
  registration ASC NULLS LAST, sessionId ASC NULLS LAST, song ASC NULLS LAST, status ASC NULLS LAST,
  userAgent ASC NULLS LAST, userId ASC NULLS LAST
LIMIT 5
