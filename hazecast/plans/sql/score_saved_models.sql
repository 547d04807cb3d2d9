WITH inputs AS (SELECT *, reading_id AS input_id FROM (${complete_examples}))
SELECT reading_id, model_name, district, obs_ts, pm25, prediction
FROM inputs JOIN (${tree_predictions}) USING (input_id)
