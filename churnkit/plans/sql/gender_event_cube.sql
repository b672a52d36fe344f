-- Clean event counts per gender value plus a grand-total row.
SELECT gender, false AS is_total, CAST(count(*) AS BIGINT) AS n_events
FROM listen_events WHERE userId IS NOT NULL AND userId <> '' GROUP BY gender
UNION ALL
SELECT NULL, true, CAST(count(*) AS BIGINT) FROM listen_events WHERE userId IS NOT NULL AND userId <> ''
