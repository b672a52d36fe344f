-- One row per (user, session) of the clean log.
SELECT userId, sessionId, CAST(count(*) AS BIGINT) AS n_events,
  CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS n_plays,
  CAST(count(song) FILTER (WHERE page = 'NextSong') AS BIGINT) AS n_songs,
  min(ts) AS first_ts, max(ts) AS last_ts,
  bool_or(coalesce(page = 'Cancellation Confirmation', false)) AS has_cancel
FROM listen_events WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId, sessionId
