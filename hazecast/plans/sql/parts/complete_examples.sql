SELECT *, ${split_columns}
FROM (${lagged_readings})
WHERE ${is_complete}
WINDOW series AS (PARTITION BY district ORDER BY obs_ts, reading_id)
