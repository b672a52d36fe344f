-- Plays and cancellations of the raw log numbered by the user's cancellations at or after them.
SELECT userId, page, ts,
  CAST(sum(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) OVER (
    PARTITION BY userId ORDER BY ts DESC NULLS LAST
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS period
FROM listen_events WHERE page IN ('NextSong', 'Cancellation Confirmation')
