-- Count, mean, sample stddev, min and max of length and ts, NULL and NaN left out.
WITH v AS (
  SELECT 'raw' AS stage, 'length' AS column_name, length AS x FROM listen_events WHERE NOT isnan(length)
  UNION ALL SELECT 'raw', 'ts', CAST(ts AS DOUBLE) FROM listen_events WHERE ts IS NOT NULL
  UNION ALL SELECT 'clean', 'length', length FROM listen_events
    WHERE userId IS NOT NULL AND userId <> '' AND NOT isnan(length)
  UNION ALL SELECT 'clean', 'ts', CAST(ts AS DOUBLE) FROM listen_events
    WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL
), s AS (SELECT * FROM (VALUES ('raw','length'),('raw','ts'),('clean','length'),('clean','ts')) t(stage, column_name))
SELECT s.stage, s.column_name, CAST(count(v.x) AS BIGINT) AS n, avg(v.x) AS mean,
  stddev_samp(v.x) AS stddev, min(v.x) AS min_value, max(v.x) AS max_value
FROM s LEFT JOIN v ON s.stage = v.stage AND s.column_name = v.column_name
GROUP BY s.stage, s.column_name
