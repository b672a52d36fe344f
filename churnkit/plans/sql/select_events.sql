-- Song plays and cancellations of the log as stored.
SELECT * FROM listen_events WHERE page IN ('NextSong', 'Cancellation Confirmation')
