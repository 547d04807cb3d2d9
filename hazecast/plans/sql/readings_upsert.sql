WITH stored AS (${current_readings}), updates AS (${winning_updates})
SELECT district, obs_ts, ${measures}, aqi, reading_id, update_id,
    CASE WHEN reading_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
FROM updates LEFT JOIN (SELECT district, obs_ts, reading_id FROM stored) USING (district, obs_ts)
UNION ALL
SELECT district, obs_ts, ${measures}, aqi, reading_id, NULL, 'kept'
FROM stored ANTI JOIN updates USING (district, obs_ts)
