WITH causes AS (
    SELECT district, CASE
        WHEN obs_ts IS NULL THEN 'no_time'
        WHEN place <= 24 THEN 'warm_up'
        WHEN len(list_filter(
            [temperature, humidity, wind_speed, pressure, pm25, pm10, no2, so2, co, o3],
            lambda value: NOT isnan(value)
        )) < 10 THEN 'measure'
        WHEN len(list_filter(
            [pm25_lag_1, pm25_lag_6, pm25_lag_24], lambda value: NOT isnan(value)
        )) < 3 THEN 'lag'
        WHEN precipitation IS NULL OR isnan(precipitation) OR aqi IS NULL THEN 'unused'
        ELSE 'clean'
    END AS cause
    FROM (${lagged_readings})
    WHERE district IS NOT NULL
)
SELECT district, count(*) AS n_rows,
    count(*) FILTER (cause = 'no_time') AS n_no_time,
    count(*) FILTER (cause = 'warm_up') AS n_warm_up,
    count(*) FILTER (cause = 'measure') AS n_missing_measure,
    count(*) FILTER (cause = 'lag') AS n_missing_lag,
    count(*) FILTER (cause = 'unused') AS n_unused_only,
    count(*) FILTER (cause = 'clean') AS n_clean
FROM causes
GROUP BY district
