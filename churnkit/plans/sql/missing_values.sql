-- NaN, NULL and empty-string counts per column of the raw log.
WITH u AS (
UNPIVOT (
  SELECT
    0 AS artist_nan, count(*) FILTER (WHERE artist IS NULL) AS artist_null, count(*) FILTER (WHERE artist = '') AS artist_empty,
    0 AS auth_nan, count(*) FILTER (WHERE auth IS NULL) AS auth_null, count(*) FILTER (WHERE auth = '') AS auth_empty,
    0 AS firstName_nan, count(*) FILTER (WHERE firstName IS NULL) AS firstName_null, count(*) FILTER (WHERE firstName = '') AS firstName_empty,
    0 AS gender_nan, count(*) FILTER (WHERE gender IS NULL) AS gender_null, count(*) FILTER (WHERE gender = '') AS gender_empty,
    0 AS itemInSession_nan, count(*) FILTER (WHERE itemInSession IS NULL) AS itemInSession_null, 0 AS itemInSession_empty,
    0 AS lastName_nan, count(*) FILTER (WHERE lastName IS NULL) AS lastName_null, count(*) FILTER (WHERE lastName = '') AS lastName_empty,
    count(*) FILTER (WHERE isnan(length)) AS length_nan, count(*) FILTER (WHERE length IS NULL) AS length_null, 0 AS length_empty,
    0 AS level_nan, count(*) FILTER (WHERE level IS NULL) AS level_null, count(*) FILTER (WHERE level = '') AS level_empty,
    0 AS location_nan, count(*) FILTER (WHERE location IS NULL) AS location_null, count(*) FILTER (WHERE location = '') AS location_empty,
    0 AS method_nan, count(*) FILTER (WHERE method IS NULL) AS method_null, count(*) FILTER (WHERE method = '') AS method_empty,
    0 AS page_nan, count(*) FILTER (WHERE page IS NULL) AS page_null, count(*) FILTER (WHERE page = '') AS page_empty,
    0 AS registration_nan, count(*) FILTER (WHERE registration IS NULL) AS registration_null, 0 AS registration_empty,
    0 AS sessionId_nan, count(*) FILTER (WHERE sessionId IS NULL) AS sessionId_null, 0 AS sessionId_empty,
    0 AS song_nan, count(*) FILTER (WHERE song IS NULL) AS song_null, count(*) FILTER (WHERE song = '') AS song_empty,
    0 AS status_nan, count(*) FILTER (WHERE status IS NULL) AS status_null, 0 AS status_empty,
    0 AS ts_nan, count(*) FILTER (WHERE ts IS NULL) AS ts_null, 0 AS ts_empty,
    0 AS userAgent_nan, count(*) FILTER (WHERE userAgent IS NULL) AS userAgent_null, count(*) FILTER (WHERE userAgent = '') AS userAgent_empty,
    0 AS userId_nan, count(*) FILTER (WHERE userId IS NULL) AS userId_null, count(*) FILTER (WHERE userId = '') AS userId_empty
  FROM listen_events
) ON COLUMNS(*) INTO NAME k VALUE v
)
SELECT split_part(k, '_', 1) AS column_name,
  CAST(max(v) FILTER (WHERE split_part(k, '_', 2) = 'nan') AS BIGINT) AS n_nan,
  CAST(max(v) FILTER (WHERE split_part(k, '_', 2) = 'null') AS BIGINT) AS n_null,
  CAST(max(v) FILTER (WHERE split_part(k, '_', 2) = 'empty') AS BIGINT) AS n_empty
FROM u GROUP BY 1
