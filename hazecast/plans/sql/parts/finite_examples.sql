SELECT *, ${split_columns}
FROM (SELECT * FROM (${lagged_readings}) WHERE ${is_complete})
WHERE ${is_finite}
WINDOW series AS (PARTITION BY district ORDER BY obs_ts, reading_id)
