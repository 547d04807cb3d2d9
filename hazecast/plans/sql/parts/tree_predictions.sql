-- Every model's prediction for each "input_id" of the relation "inputs".
SELECT input_id, model_name, sum(coalesce(leaf_values[third - 6], 0)) AS prediction
FROM (
    SELECT input_id, model_name, leaf_values,
        2 - goes_left[1] AS first,
        2 * first + 2 - goes_left[first + 1] AS second,
        2 * second + 2 - goes_left[second + 1] AS third
    FROM (
        SELECT input_id, model_name, leaf_values,
            list_transform([1, 2, 3, 4, 5, 6, 7], lambda i: coalesce(
                coalesce(vector[slots[i]], (district = districts[i])::DOUBLE) <= thresholds[i]
                    AND NOT isnan(thresholds[i]),
                false
            )::INT) AS goes_left
        FROM (
            SELECT input_id, district, [
                ${numeric_features}, is_weekend, hour_sin, hour_cos, day_of_week_sin, day_of_week_cos
            ] AS vector
            FROM inputs
        ), (
            SELECT *,
                list_transform(split_features, lambda name: list_position([
                    'temperature', 'humidity', 'wind_speed', 'pressure', 'pm10', 'no2', 'so2', 'co',
                    'o3', 'pm25_lag_1', 'pm25_lag_6', 'pm25_lag_24', 'is_weekend', 'hour_sin',
                    'hour_cos', 'day_of_week_sin', 'day_of_week_cos'
                ], name)) AS slots,
                list_transform(split_features, lambda name:
                    CASE WHEN starts_with(name, 'district=') THEN name[10:] END
                ) AS districts
            FROM model_trees
        )
    )
)
GROUP BY ALL
