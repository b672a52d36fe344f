-- Distinct values of the categorical columns, as text, with event counts.
SELECT 'page' AS column_name, page AS value, CAST(count(*) AS BIGINT) AS n_events FROM listen_events GROUP BY page
UNION ALL SELECT 'gender', gender, count(*) FROM listen_events GROUP BY gender
UNION ALL SELECT 'auth', auth, count(*) FROM listen_events GROUP BY auth
UNION ALL SELECT 'level', level, count(*) FROM listen_events GROUP BY level
UNION ALL SELECT 'method', method, count(*) FROM listen_events GROUP BY method
UNION ALL SELECT 'status', CAST(status AS VARCHAR), count(*) FROM listen_events GROUP BY status
