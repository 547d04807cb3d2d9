WITH inputs AS (
    SELECT *, row_number() OVER (ORDER BY district, obs_ts, reading_id)::INT AS input_id
    FROM (${complete_examples})
    WHERE split = 'test'
    QUALIFY input_id <= 100
)
SELECT input_id AS trace_position, reading_id, district, obs_ts, pm25 AS actual, prediction
FROM inputs JOIN (${tree_predictions}) USING (input_id)
WHERE model_name = 'onehot'
