-- Current account row per user: greatest updated_at, ties by the other columns (NULL lowest).
SELECT userId, updated_at, firstName, lastName, gender, location, registration, level FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY updated_at DESC NULLS LAST,
    firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, location DESC NULLS LAST,
    registration DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM user_accounts) WHERE rn = 1
