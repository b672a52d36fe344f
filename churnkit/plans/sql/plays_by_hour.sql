-- Clean plays per UTC hour of day.
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_plays
FROM listen_events WHERE userId IS NOT NULL AND userId <> '' AND page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1 ORDER BY 1
