SELECT district, day_of_week, hour, is_weekend, count(*) AS n_rows,
    avg(pm25) AS mean_pm25, max(pm25) AS max_pm25, min(overall) AS district_mean_pm25
FROM (
    SELECT *, avg(pm25) OVER (PARTITION BY district) AS overall
    FROM (${lagged_readings})
    WHERE district IS NOT NULL AND obs_ts IS NOT NULL AND isfinite(pm25)
)
GROUP BY ALL
