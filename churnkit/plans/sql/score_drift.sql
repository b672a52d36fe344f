-- Distribution of scores per run and its greatest distance in cumulative share from the run before.
WITH usable AS (
  SELECT run_at, userId, arg_max(probability, score_id) AS p FROM churn_scores
  WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability) GROUP BY ALL),
runs AS (
  SELECT run_at, count(*) AS n_users, avg(p) AS mean_probability,
    [count(*) FILTER (p < 0.1), count(*) FILTER (p >= 0.1 AND p < 0.2), count(*) FILTER (p >= 0.2 AND p < 0.3),
     count(*) FILTER (p >= 0.3 AND p < 0.4), count(*) FILTER (p >= 0.4 AND p < 0.5),
     count(*) FILTER (p >= 0.5 AND p < 0.6), count(*) FILTER (p >= 0.6 AND p < 0.7),
     count(*) FILTER (p >= 0.7 AND p < 0.8), count(*) FILTER (p >= 0.8 AND p < 0.9),
     count(*) FILTER (p >= 0.9)] AS by_tenth,
    lag(run_at) OVER (ORDER BY run_at) AS previous_run_at
  FROM usable GROUP BY run_at),
points AS (
  SELECT r.run_at, u.p, u.run_at = r.run_at AS own
  FROM runs r JOIN usable u ON u.run_at IN (r.run_at, r.previous_run_at)),
gaps AS (
  SELECT run_at, abs(count(*) FILTER (own) OVER so_far / count(*) FILTER (own) OVER (PARTITION BY run_at)
    - count(*) FILTER (NOT own) OVER so_far / nullif(count(*) FILTER (NOT own) OVER (PARTITION BY run_at), 0)) AS gap
  FROM points WINDOW so_far AS (PARTITION BY run_at ORDER BY p RANGE UNBOUNDED PRECEDING))
SELECT runs.*, shift FROM runs JOIN (SELECT run_at, max(gap) AS shift FROM gaps GROUP BY run_at) USING (run_at)
