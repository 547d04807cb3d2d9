SELECT district, date_trunc('hour', obs_ts) AS hour_start, arg_max(pm25, reading_id) AS value
FROM air_readings
WHERE district IS NOT NULL AND obs_ts IS NOT NULL AND isfinite(pm25)
GROUP BY ALL
