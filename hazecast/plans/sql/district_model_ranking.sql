SELECT *, row_number() OVER (
    PARTITION BY district
    ORDER BY round(rmse, 6), round(mae, 6), round(r2, 6) DESC NULLS LAST, model_name
)::INT AS model_rank
FROM (
    SELECT district, model_name, count(*) AS n_scored, avg(abs(error)) AS mae,
        sqrt(avg(error * error)) AS rmse, ${r_squared} AS r2
    FROM (${matched_estimates})
    GROUP BY district, model_name
)
