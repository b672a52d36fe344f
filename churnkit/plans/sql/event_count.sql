-- Events before and after cleaning.
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_events FROM listen_events
UNION ALL
SELECT 'clean', CAST(count(*) AS BIGINT) FROM listen_events WHERE userId IS NOT NULL AND userId <> ''
