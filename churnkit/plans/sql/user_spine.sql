-- Distinct clean user ids.
SELECT DISTINCT userId FROM listen_events WHERE userId IS NOT NULL AND userId <> ''
