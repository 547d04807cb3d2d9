SELECT *, ${row_lags}
FROM (SELECT reading_id, district, obs_ts, if(isnan(pm25), NULL, pm25) AS pm25 FROM air_readings)
WINDOW series AS (
    PARTITION BY district, CASE WHEN district IS NULL THEN reading_id END
    ORDER BY obs_ts NULLS LAST, reading_id
)
