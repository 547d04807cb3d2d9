SELECT district, lag_rows, count(*) AS n_test, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse, ${r_squared} AS r2
FROM (
    SELECT district, pm25 AS actual, unnest([1, 6, 24]) AS lag_rows,
        unnest([pm25_lag_1, pm25_lag_6, pm25_lag_24]) - pm25 AS error
    FROM (${finite_examples})
    WHERE split = 'test'
)
GROUP BY district, lag_rows
