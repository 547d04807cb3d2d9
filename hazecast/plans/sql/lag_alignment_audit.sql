WITH spans AS (
    SELECT district, lag_rows,
        epoch(obs_ts - lag(obs_ts, lag_rows) OVER (
            PARTITION BY district, lag_rows ORDER BY obs_ts, reading_id
        )) / 3600 AS hours
    FROM (SELECT *, unnest([1, 6, 24]) AS lag_rows FROM air_readings)
    WHERE district IS NOT NULL AND obs_ts IS NOT NULL
)
SELECT district, lag_rows, count(hours) AS n_pairs,
    count(*) FILTER (hours = lag_rows) AS n_exact,
    count(*) FILTER (hours < lag_rows) AS n_shorter,
    count(*) FILTER (hours > lag_rows) AS n_longer,
    max(hours) AS max_span_hours
FROM spans
GROUP BY district, lag_rows
