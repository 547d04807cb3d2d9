WITH periods AS (
    SELECT feature, split, avg(value) AS mean,
        CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS std
    FROM (${finite_examples}) UNPIVOT (value FOR feature IN (
        pm25, ${numeric_features}, is_weekend, hour_sin, hour_cos, day_of_week_sin, day_of_week_cos
    ))
    GROUP BY feature, split
), summary AS (
    SELECT feature,
        max(mean) FILTER (split = 'train') AS train_mean,
        max(mean) FILTER (split = 'test') AS test_mean,
        max(std) FILTER (split = 'train') AS train_std,
        max(std) FILTER (split = 'test') AS test_std,
        CASE WHEN train_std >= 1e-9 THEN (test_mean - train_mean) / train_std END AS mean_shift
    FROM periods
    GROUP BY feature
)
SELECT feature,
    CASE WHEN abs(COLUMNS(* EXCLUDE feature)) < 1e-9 THEN 0 ELSE COLUMNS(* EXCLUDE feature) END
FROM summary
