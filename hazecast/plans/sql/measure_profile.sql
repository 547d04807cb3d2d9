SELECT district, measure_name,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (NOT isfinite(value)) AS n_not_finite,
    count(*) FILTER (isfinite(value)) AS n_finite,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value,
    CASE WHEN min_value = max_value THEN 0 ELSE stddev_pop(value) FILTER (isfinite(value)) END
        AS std_value
FROM air_readings UNPIVOT INCLUDE NULLS (value FOR measure_name IN (${measures}))
WHERE district IS NOT NULL
GROUP BY district, measure_name
