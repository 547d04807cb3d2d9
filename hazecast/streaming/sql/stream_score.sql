WITH hours AS (
    SELECT *, date_trunc('hour', obs_ts) AS hour_start
    FROM air_readings
    WHERE district IS NOT NULL AND obs_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY district, hour_start ORDER BY reading_id DESC) = 1
), lagged AS (
    SELECT h.*, a.pm25 AS pm25_lag_1, b.pm25 AS pm25_lag_6, c.pm25 AS pm25_lag_24
    FROM hours h
    JOIN hours a ON a.district = h.district AND a.hour_start = h.hour_start - to_hours(1)
    JOIN hours b ON b.district = h.district AND b.hour_start = h.hour_start - to_hours(6)
    JOIN hours c ON c.district = h.district AND c.hour_start = h.hour_start - to_hours(24)
), inputs AS (
    SELECT *, reading_id AS input_id, hour(hour_start) AS hour,
        isodow(hour_start) - 1 AS day_of_week, ${calendar_features}
    FROM lagged
    WHERE len(list_filter([${numeric_features}], lambda value: NOT isnan(value))) = 12
)
SELECT district, hour_start, reading_id, prediction
FROM inputs JOIN (${tree_predictions}) USING (input_id)
WHERE model_name = 'onehot'
