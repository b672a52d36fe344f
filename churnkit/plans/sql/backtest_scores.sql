-- Per run whose 14 days are over: cancellations among the scored users and all pairs compared by score.
WITH usable AS (
  SELECT run_at, userId, arg_max(probability, score_id) AS p FROM churn_scores
  WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability) GROUP BY ALL),
judged AS (
  SELECT u.run_at, p, EXISTS (
    SELECT 1 FROM listen_events e WHERE e.userId = u.userId AND page = 'Cancellation Confirmation'
      AND ts * 1000 >= epoch_us(u.run_at) AND ts * 1000 < epoch_us(u.run_at) + 14 * 86400000000) AS gone
  FROM usable u WHERE epoch_us(u.run_at) + 14 * 86400000000 <= (SELECT max(ts) * 1000 FROM listen_events)),
pairs AS (
  SELECT a.run_at, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
  FROM judged a JOIN judged b ON a.run_at = b.run_at AND a.gone AND NOT b.gone GROUP BY a.run_at)
SELECT run_at, count(*) AS n_users, count(*) FILTER (gone) AS n_cancelled, avg(p) AS mean_probability,
  count(*) FILTER (gone) / count(*) AS cancel_rate, any_value(auc) AS auc
FROM judged LEFT JOIN pairs USING (run_at) GROUP BY run_at
