-- Position, name, SQL type and non-NULL count of each log column.
SELECT CAST(ordinal_position AS INTEGER) AS position, c.column_name,
  lower(CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE data_type END) AS data_type, n.n_non_null
FROM information_schema.columns c
JOIN (UNPIVOT (SELECT count(artist) AS artist, count(auth) AS auth, count(firstName) AS firstName,
    count(gender) AS gender, count(itemInSession) AS itemInSession, count(lastName) AS lastName,
    count(length) AS length, count(level) AS level, count(location) AS location, count(method) AS method,
    count(page) AS page, count(registration) AS registration, count(sessionId) AS sessionId,
    count(song) AS song, count(status) AS status, count(ts) AS ts, count(userAgent) AS userAgent,
    count(userId) AS userId FROM listen_events)
  ON COLUMNS(*) INTO NAME column_name VALUE n_non_null) n ON n.column_name = c.column_name
WHERE c.table_name = 'listen_events'
