WITH hourly AS (${hourly_values})
SELECT reading_id, r.district, obs_ts,
    a.value AS pm25_lag_1h, b.value AS pm25_lag_6h, c.value AS pm25_lag_24h
FROM (SELECT *, date_trunc('hour', obs_ts) AS own_hour FROM air_readings) r
LEFT JOIN hourly a ON a.district = r.district AND a.hour_start = own_hour - to_hours(1)
LEFT JOIN hourly b ON b.district = r.district AND b.hour_start = own_hour - to_hours(6)
LEFT JOIN hourly c ON c.district = r.district AND c.hour_start = own_hour - to_hours(24)
