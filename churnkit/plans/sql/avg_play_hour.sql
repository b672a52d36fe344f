-- Mean UTC hour of day of each clean user's plays.
SELECT userId, avg(hour(epoch_ms(ts))) AS avg_play_hour
FROM listen_events WHERE userId IS NOT NULL AND userId <> '' AND page = 'NextSong' GROUP BY userId
