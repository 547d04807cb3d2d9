SELECT district, obs_ts, count(*) AS n_rows,
    count(DISTINCT row(${measures}, aqi)) AS n_versions,
    min(reading_id) AS first_reading_id,
    max(reading_id) AS last_reading_id,
    min(pm25) FILTER (isfinite(pm25)) AS pm25_min,
    max(pm25) FILTER (isfinite(pm25)) AS pm25_max
FROM (SELECT reading_id, district, obs_ts, ${values_without_nan} FROM air_readings)
WHERE district IS NOT NULL AND obs_ts IS NOT NULL
GROUP BY district, obs_ts
HAVING count(*) > 1
