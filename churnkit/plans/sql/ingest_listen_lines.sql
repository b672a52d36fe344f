-- Valid feed lines parsed with the fixed log schema.
WITH j AS (
  SELECT line_id, received, CASE WHEN json_valid(line) THEN line END AS line FROM listen_lines),
c AS (
  SELECT line_id, received, line,
    CASE WHEN NOT coalesce(json_valid(line) AND json_type(line) = 'OBJECT', false) THEN 'unparseable'
      WHEN NOT ((json_type(line, '$."artist"') IS NULL OR json_type(line, '$."artist"') IN ('VARCHAR', 'NULL'))
      AND (json_type(line, '$."auth"') IS NULL OR json_type(line, '$."auth"') IN ('VARCHAR', 'NULL'))
      AND (json_type(line, '$."firstName"') IS NULL OR json_type(line, '$."firstName"') IN ('VARCHAR', 'NULL'))
      AND (json_type(line, '$."gender"') IS NULL OR json_type(line, '$."gender"') IN ('VARCHAR', 'NULL'))
      AND (json_type(line, '$."itemInSession"') IS NULL OR json_type(line, '$."itemInSession"') IN ('BIGINT', 'NULL') OR (json_type(line, '$."itemInSession"') = 'UBIGINT' AND TRY_CAST(json_extract(line, '$."itemInSession"') AS HUGEINT) <= 9223372036854775807))
      AND (json_type(line, '$."lastName"') IS NULL OR json_type(line, '$."lastName"') IN ('VARCHAR', 'NULL'))
      AND (json_type(line, '$."length"') IS NULL OR json_type(line, '$."length"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
      AND (json_type(line, '$."level"') IS NULL OR json_type(line, '$."level"') IN ('VARCHAR', 'NULL'))
      AND (json_type(line, '$."location"') IS NULL OR json_type(line, '$."location"') IN ('VARCHAR', 'NULL'))
      AND (json_type(line, '$."method"') IS NULL OR json_type(line, '$."method"') IN ('VARCHAR', 'NULL'))
      AND (json_type(line, '$."page"') IS NULL OR json_type(line, '$."page"') IN ('VARCHAR', 'NULL'))
      AND (json_type(line, '$."registration"') IS NULL OR json_type(line, '$."registration"') IN ('BIGINT', 'NULL') OR (json_type(line, '$."registration"') = 'UBIGINT' AND TRY_CAST(json_extract(line, '$."registration"') AS HUGEINT) <= 9223372036854775807))
      AND (json_type(line, '$."sessionId"') IS NULL OR json_type(line, '$."sessionId"') IN ('BIGINT', 'NULL') OR (json_type(line, '$."sessionId"') = 'UBIGINT' AND TRY_CAST(json_extract(line, '$."sessionId"') AS HUGEINT) <= 9223372036854775807))
      AND (json_type(line, '$."song"') IS NULL OR json_type(line, '$."song"') IN ('VARCHAR', 'NULL'))
      AND (json_type(line, '$."status"') IS NULL OR json_type(line, '$."status"') IN ('BIGINT', 'NULL') OR (json_type(line, '$."status"') = 'UBIGINT' AND TRY_CAST(json_extract(line, '$."status"') AS HUGEINT) <= 9223372036854775807))
      AND (json_type(line, '$."ts"') IS NULL OR json_type(line, '$."ts"') IN ('BIGINT', 'NULL') OR (json_type(line, '$."ts"') = 'UBIGINT' AND TRY_CAST(json_extract(line, '$."ts"') AS HUGEINT) <= 9223372036854775807))
      AND (json_type(line, '$."userAgent"') IS NULL OR json_type(line, '$."userAgent"') IN ('VARCHAR', 'NULL'))
      AND (json_type(line, '$."userId"') IS NULL OR json_type(line, '$."userId"') IN ('VARCHAR', 'NULL'))) THEN 'wrong_type'
      WHEN NOT (coalesce(json_type(line, '$."userId"'), 'NULL') <> 'NULL' AND coalesce(json_type(line, '$."ts"'), 'NULL') <> 'NULL' AND coalesce(json_type(line, '$."page"'), 'NULL') <> 'NULL') THEN 'missing_field' END AS reason
  FROM j)
SELECT line_id,
  json_extract_string(line, '$."artist"') AS artist,
  json_extract_string(line, '$."auth"') AS auth,
  json_extract_string(line, '$."firstName"') AS firstName,
  json_extract_string(line, '$."gender"') AS gender,
  TRY_CAST(json_extract(line, '$."itemInSession"') AS BIGINT) AS itemInSession,
  json_extract_string(line, '$."lastName"') AS lastName,
  TRY_CAST(json_extract(line, '$."length"') AS DOUBLE) AS length,
  json_extract_string(line, '$."level"') AS level,
  json_extract_string(line, '$."location"') AS location,
  json_extract_string(line, '$."method"') AS method,
  json_extract_string(line, '$."page"') AS page,
  TRY_CAST(json_extract(line, '$."registration"') AS BIGINT) AS registration,
  TRY_CAST(json_extract(line, '$."sessionId"') AS BIGINT) AS sessionId,
  json_extract_string(line, '$."song"') AS song,
  TRY_CAST(json_extract(line, '$."status"') AS BIGINT) AS status,
  TRY_CAST(json_extract(line, '$."ts"') AS BIGINT) AS ts,
  json_extract_string(line, '$."userAgent"') AS userAgent,
  json_extract_string(line, '$."userId"') AS userId
FROM c WHERE reason IS NULL
