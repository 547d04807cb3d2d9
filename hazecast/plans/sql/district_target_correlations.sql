WITH pairs AS (
    SELECT district, feature,
        CASE WHEN isfinite(value) AND isfinite(target) THEN value END AS x,
        CASE WHEN isfinite(value) AND isfinite(target) THEN target END AS y
    FROM (SELECT *, pm25 AS target FROM air_readings)
        UNPIVOT INCLUDE NULLS (value FOR feature IN (${measures}))
    WHERE district IS NOT NULL AND feature <> 'pm25'
)
SELECT district, feature, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN
        CASE WHEN abs(corr(x, y)) < 1e-9 THEN 0 ELSE corr(x, y) END
    END AS corr
FROM pairs
GROUP BY district, feature
