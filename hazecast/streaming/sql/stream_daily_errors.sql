SELECT model_name, obs_ts::DATE AS obs_date, count(*) AS n_scored, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse, max(abs(error)) AS max_abs_error
FROM (${matched_estimates})
GROUP BY ALL
