-- Distinct user ids (NULL and '' one value each) before and after cleaning.
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_users FROM (SELECT DISTINCT userId FROM listen_events)
UNION ALL
SELECT 'clean', CAST(count(DISTINCT userId) AS BIGINT) FROM listen_events WHERE userId <> ''
