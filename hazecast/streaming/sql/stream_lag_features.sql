SELECT *, ${row_lags}
FROM (SELECT reading_id, district, obs_ts, if(isnan(pm25), NULL, pm25) AS pm25 FROM air_readings)
WHERE district IS NOT NULL AND obs_ts IS NOT NULL
WINDOW series AS (PARTITION BY district ORDER BY obs_ts, reading_id)
