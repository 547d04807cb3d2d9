SELECT *, estimate - actual AS error
FROM (SELECT DISTINCT * FROM estimate_log WHERE isfinite(estimate))
JOIN (
    SELECT district, obs_ts, arg_max(pm25, reading_id) AS actual
    FROM air_readings
    WHERE isfinite(pm25)
    GROUP BY ALL
) USING (district, obs_ts)
