-- Mean non-NULL songs per session with a play, per clean user.
SELECT userId, avg(n) AS avg_sess_songs FROM (
  SELECT userId, sessionId, count(song) AS n FROM listen_events
  WHERE userId IS NOT NULL AND userId <> '' AND page = 'NextSong' GROUP BY userId, sessionId)
GROUP BY userId
