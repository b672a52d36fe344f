-- Gender values indexed by descending clean event count, ties by value, NULL last.
WITH c AS (SELECT gender, count(*) AS n FROM listen_events WHERE userId IS NOT NULL AND userId <> '' GROUP BY gender)
SELECT gender, CAST(n AS BIGINT) AS n_events,
  CAST(row_number() OVER (ORDER BY gender IS NULL, n DESC, gender) - 1 AS DOUBLE) AS gender_index
FROM c
