-- Distinct clean users with a cancellation confirmation.
SELECT DISTINCT userId FROM listen_events
WHERE userId IS NOT NULL AND userId <> '' AND page = 'Cancellation Confirmation'
