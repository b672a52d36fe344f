-- Churn label per clean user.
SELECT userId, CAST(max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS INTEGER) AS label
FROM listen_events WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId
