WITH inputs AS (SELECT *, reading_id AS input_id FROM (${finite_examples})), periods AS (
    SELECT model_name, split, count(*) AS size, ${r_squared} AS r2
    FROM (
        SELECT model_name, split, pm25 AS actual, prediction - pm25 AS error
        FROM inputs JOIN (${tree_predictions}) USING (input_id)
    )
    GROUP BY model_name, split
)
SELECT model_name,
    coalesce(max(size) FILTER (split = 'train'), 0) AS n_train,
    coalesce(max(size) FILTER (split = 'test'), 0) AS n_test,
    max(r2) FILTER (split = 'train') AS train_r2,
    max(r2) FILTER (split = 'test') AS test_r2
FROM periods
GROUP BY model_name
