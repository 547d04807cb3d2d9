WITH hourly AS (${hourly_values}), pairs AS (
    SELECT lag_hours, now.value AS x, earlier.value AS y
    FROM (SELECT *, unnest(range(1, 49)) AS lag_hours FROM hourly) now
    JOIN hourly earlier
        ON earlier.district = now.district
        AND earlier.hour_start = now.hour_start - to_hours(lag_hours)
)
SELECT lag_hours::INT AS lag_hours, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM range(1, 49) lags(lag_hours) LEFT JOIN pairs USING (lag_hours)
GROUP BY ALL
