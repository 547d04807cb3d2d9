WITH placed AS (
    SELECT *, date_trunc('hour', obs_ts) AS hour_start
    FROM air_readings
    WHERE district IS NOT NULL AND obs_ts IS NOT NULL
),
observed AS (
    SELECT district, hour_start, measure, arg_max(value, reading_id) AS value
    FROM placed UNPIVOT (value FOR measure IN (${measures}))
    WHERE isfinite(value)
    GROUP BY ALL
),
gaps AS (
    SELECT *, lead(value) OVER series AS next_value,
        date_diff('hour', hour_start, lead(hour_start) OVER series) AS span
    FROM observed
    WINDOW series AS (PARTITION BY district, measure ORDER BY hour_start)
),
filled AS (
    SELECT district, hour_start + to_hours(step) AS hour_start, measure,
        value + (next_value - value) * step / span AS line
    FROM gaps JOIN range(1, 7) AS steps(step) ON step < span AND span <= 7
)
SELECT district, hour_start, ${measures},
    coalesce(n_readings, 0) AS n_readings, coalesce(n_filled, 0)::INT AS n_filled
FROM (
    FROM observed
    UNION ALL
    SELECT district, hour_start, measure, if(abs(line) < 1e-9, 0, line) FROM filled
) PIVOT (max(value) FOR measure IN (${measures}))
LEFT JOIN (SELECT district, hour_start, count(*) AS n_readings FROM placed GROUP BY ALL)
    USING (district, hour_start)
LEFT JOIN (SELECT district, hour_start, count(*) AS n_filled FROM filled GROUP BY ALL)
    USING (district, hour_start)
