WITH misses AS (
    SELECT model_name, district, obs_ts, arg_max(abs(error), estimate_id) AS miss
    FROM (${matched_estimates})
    GROUP BY ALL
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
    avg(a.miss) AS mae_a, avg(b.miss) AS mae_b,
    count(*) FILTER (abs(a.miss - b.miss) > 1e-9 AND a.miss < b.miss) AS n_a_better,
    count(*) FILTER (abs(a.miss - b.miss) > 1e-9 AND a.miss > b.miss) AS n_b_better,
    count(*) FILTER (abs(a.miss - b.miss) <= 1e-9) AS n_ties
FROM misses a JOIN misses b USING (district, obs_ts)
WHERE a.model_name < b.model_name
GROUP BY ALL
