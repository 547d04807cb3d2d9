SELECT model_name, count(*) AS n_scored, avg(abs(error)) AS mae, avg(error * error) AS mse,
    sqrt(avg(error * error)) AS rmse, ${r_squared} AS r2
FROM (${matched_estimates})
GROUP BY model_name
