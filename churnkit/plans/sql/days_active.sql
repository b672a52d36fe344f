-- UTC calendar days between each clean user's first and last event.
SELECT userId, CAST(date_diff('day', CAST(epoch_ms(min(ts)) AS DATE), CAST(epoch_ms(max(ts)) AS DATE)) AS INTEGER) AS days_active
FROM listen_events WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId
