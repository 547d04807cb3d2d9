SELECT district, obs_ts, reading_id, ${values_without_nan}
FROM air_readings
WHERE district IS NOT NULL AND obs_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY district, obs_ts ORDER BY reading_id DESC) = 1
