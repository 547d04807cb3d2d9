SELECT *, ${row_lags},
    row_number() OVER series AS place,
    hour(obs_ts)::INT AS hour,
    (isodow(obs_ts) - 1)::INT AS day_of_week,
    ${calendar_features}
FROM air_readings
WINDOW series AS (PARTITION BY district ORDER BY obs_ts NULLS LAST, reading_id)
