WITH inputs AS (
    SELECT *, reading_id AS input_id
    FROM (${lagged_readings})
    WHERE district IS NOT NULL AND obs_ts IS NOT NULL AND isfinite(pm25) IS NOT TRUE
        AND len(list_filter([${numeric_features}], lambda value: isfinite(value))) = 12
)
SELECT reading_id, district, obs_ts, prediction AS estimate
FROM inputs JOIN (${tree_predictions}) USING (input_id)
WHERE model_name = 'onehot'
