-- Per stage and column: type, rows, NULLs, NaN, empty strings and exact distinct non-NULL values.
WITH staged AS (
  SELECT 'raw' AS stage, * FROM listen_events
  UNION ALL SELECT 'clean', * FROM listen_events WHERE userId IS NOT NULL AND userId <> ''
), v AS (
  SELECT stage, 'artist' AS column_name, 'string' AS data_type, artist AS s, NULL::DOUBLE AS d FROM staged
  UNION ALL SELECT stage, 'auth', 'string', auth, NULL FROM staged
  UNION ALL SELECT stage, 'firstName', 'string', firstName, NULL FROM staged
  UNION ALL SELECT stage, 'gender', 'string', gender, NULL FROM staged
  UNION ALL SELECT stage, 'itemInSession', 'bigint', CAST(itemInSession AS VARCHAR), NULL FROM staged
  UNION ALL SELECT stage, 'lastName', 'string', lastName, NULL FROM staged
  UNION ALL SELECT stage, 'length', 'double', NULL, length FROM staged
  UNION ALL SELECT stage, 'level', 'string', level, NULL FROM staged
  UNION ALL SELECT stage, 'location', 'string', location, NULL FROM staged
  UNION ALL SELECT stage, 'method', 'string', method, NULL FROM staged
  UNION ALL SELECT stage, 'page', 'string', page, NULL FROM staged
  UNION ALL SELECT stage, 'registration', 'bigint', CAST(registration AS VARCHAR), NULL FROM staged
  UNION ALL SELECT stage, 'sessionId', 'bigint', CAST(sessionId AS VARCHAR), NULL FROM staged
  UNION ALL SELECT stage, 'song', 'string', song, NULL FROM staged
  UNION ALL SELECT stage, 'status', 'bigint', CAST(status AS VARCHAR), NULL FROM staged
  UNION ALL SELECT stage, 'ts', 'bigint', CAST(ts AS VARCHAR), NULL FROM staged
  UNION ALL SELECT stage, 'userAgent', 'string', userAgent, NULL FROM staged
  UNION ALL SELECT stage, 'userId', 'string', userId, NULL FROM staged
)
SELECT stage, column_name, data_type,
  CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE (data_type = 'double' AND d IS NULL) OR (data_type <> 'double' AND s IS NULL)) AS BIGINT) AS n_null,
  CAST(count(*) FILTER (WHERE isnan(d)) AS BIGINT) AS n_nan,
  CAST(count(*) FILTER (WHERE data_type = 'string' AND s = '') AS BIGINT) AS n_empty,
  CAST(CASE WHEN data_type = 'double' THEN count(DISTINCT d) ELSE count(DISTINCT s) END AS BIGINT) AS n_distinct
FROM v GROUP BY stage, column_name, data_type
