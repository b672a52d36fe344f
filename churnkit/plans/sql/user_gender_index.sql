-- Each clean user's greatest gender and its index.
WITH clean AS (SELECT * FROM listen_events WHERE userId IS NOT NULL AND userId <> ''),
c AS (SELECT gender, count(*) AS n FROM clean GROUP BY gender),
idx AS (SELECT gender, CAST(row_number() OVER (ORDER BY gender IS NULL, n DESC, gender) - 1 AS DOUBLE) AS gi FROM c),
u AS (SELECT userId, max(gender) AS gender FROM clean GROUP BY userId)
SELECT u.userId, u.gender, idx.gi AS gender_dum FROM u JOIN idx ON u.gender IS NOT DISTINCT FROM idx.gender
