-- Distinct pages of events with an empty user id.
SELECT DISTINCT page FROM listen_events WHERE userId = ''
