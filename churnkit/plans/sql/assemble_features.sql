-- Six zero-filled features per user packed into one array with the label.
WITH clean AS (SELECT * FROM listen_events WHERE userId IS NOT NULL AND userId <> ''),
feat AS (SELECT * FROM clean),
idx AS (
  SELECT gender, CAST(row_number() OVER (ORDER BY gender IS NULL, n DESC, gender) - 1 AS DOUBLE) AS gi
  FROM (SELECT gender, count(*) AS n FROM feat GROUP BY gender) c),
lab AS (
  SELECT userId, max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS label
  FROM clean GROUP BY userId),
base AS (
  SELECT userId,
    avg(CASE WHEN page = 'NextSong' THEN hour(epoch_ms(ts)) END) AS avg_play_hour,
    max(gender) AS gender,
    date_diff('day', CAST(epoch_ms(min(ts)) AS DATE), CAST(epoch_ms(max(ts)) AS DATE)) AS days_active,
    count(DISTINCT sessionId) + max(CASE WHEN sessionId IS NULL THEN 1 ELSE 0 END) AS n_sessions,
    nullif(count(*) FILTER (WHERE page = 'Error'), 0) AS n_errors
  FROM feat GROUP BY userId),
songs AS (
  SELECT userId, avg(n) AS avg_sess_songs FROM (
    SELECT userId, sessionId, count(song) AS n FROM feat WHERE page = 'NextSong' GROUP BY userId, sessionId) s
  GROUP BY userId),
t AS (
  SELECT b.userId, CAST(l.label AS INTEGER) AS label, b.avg_play_hour, i.gi AS gender_dum,
    CAST(b.days_active AS INTEGER) AS days_active, CAST(b.n_sessions AS BIGINT) AS n_sessions,
    s.avg_sess_songs, CAST(b.n_errors AS BIGINT) AS n_errors
  FROM base b JOIN lab l ON l.userId = b.userId
  LEFT JOIN songs s ON s.userId = b.userId
  LEFT JOIN idx i ON i.gender IS NOT DISTINCT FROM b.gender)
SELECT userId, label, [CAST(coalesce(avg_play_hour, 0) AS DOUBLE), CAST(coalesce(gender_dum, 0) AS DOUBLE),
  CAST(coalesce(days_active, 0) AS DOUBLE), CAST(coalesce(n_sessions, 0) AS DOUBLE),
  CAST(coalesce(avg_sess_songs, 0) AS DOUBLE), CAST(coalesce(n_errors, 0) AS DOUBLE)] AS features
FROM t
