SELECT reading_id, district, obs_ts,
    row_number() OVER (ORDER BY district, obs_ts NULLS LAST, reading_id) AS sort_position,
    row_number() OVER (PARTITION BY district ORDER BY obs_ts NULLS LAST, reading_id) AS row_num,
    count(*) OVER (PARTITION BY district) AS n_rows
FROM air_readings
WHERE district IS NOT NULL
