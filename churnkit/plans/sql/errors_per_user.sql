-- Error events per clean user, NULL when none.
SELECT userId, CAST(nullif(count(*) FILTER (WHERE page = 'Error'), 0) AS BIGINT) AS n_errors
FROM listen_events WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId
