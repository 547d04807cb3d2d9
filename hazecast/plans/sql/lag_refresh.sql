WITH stored AS (SELECT district, obs_ts, pm25 FROM (${current_readings})),
updates AS (SELECT district, obs_ts, pm25 FROM (${winning_updates})),
old AS (
    SELECT *, ${row_lags} FROM stored WINDOW series AS (PARTITION BY district ORDER BY obs_ts)
), new AS (
    SELECT *, ${row_lags}
    FROM (
        SELECT * FROM updates
        UNION ALL
        SELECT * FROM stored ANTI JOIN updates USING (district, obs_ts)
    )
    WINDOW series AS (PARTITION BY district ORDER BY obs_ts)
)
SELECT changed.*, CASE WHEN stored.obs_ts IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
FROM (SELECT * FROM new EXCEPT SELECT * FROM old) changed
LEFT JOIN stored USING (district, obs_ts)
