SELECT model_name, dimension, bucket::INT AS bucket, count(*) AS n_scored,
    CASE WHEN abs(avg(error)) < 1e-9 THEN 0 ELSE avg(error) END AS bias,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM (
    SELECT model_name, error, hour(obs_ts) AS hour, isodow(obs_ts) - 1 AS day_of_week,
        CASE WHEN actual < 25 THEN 0 WHEN actual < 50 THEN 1 WHEN actual < 100 THEN 2 ELSE 3 END
            AS level
    FROM (${matched_estimates})
) UNPIVOT (bucket FOR dimension IN (hour, day_of_week, level))
GROUP BY ALL
