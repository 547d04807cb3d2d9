WITH inputs AS (SELECT *, reading_id AS input_id FROM (${finite_examples}) WHERE split = 'test')
SELECT *, row_number() OVER (
    ORDER BY round(rmse, 6), round(mae, 6), round(r2, 6) DESC NULLS LAST, model_name
)::INT AS model_rank
FROM (
    SELECT model_name, count(*) AS n_test, avg(abs(error)) AS mae,
        sqrt(avg(error * error)) AS rmse, ${r_squared} AS r2
    FROM (
        SELECT model_name, pm25 AS actual, prediction - pm25 AS error
        FROM inputs JOIN (${tree_predictions}) USING (input_id)
    )
    GROUP BY model_name
)
