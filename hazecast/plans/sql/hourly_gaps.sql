WITH present AS (
    SELECT DISTINCT district, date_trunc('hour', obs_ts) AS hour_start
    FROM air_readings
    WHERE district IS NOT NULL AND obs_ts IS NOT NULL
)
SELECT district,
    lag(hour_start) OVER (PARTITION BY district ORDER BY hour_start) + to_hours(1) AS gap_start,
    hour_start - to_hours(1) AS gap_end,
    date_diff('hour', gap_start, hour_start) AS n_hours
FROM present
QUALIFY n_hours > 0
