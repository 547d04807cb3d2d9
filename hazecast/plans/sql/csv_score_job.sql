WITH kept AS (
    SELECT *
    FROM (${accepted_lines})
    WHERE district IS NOT NULL AND obs_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY district, obs_ts ORDER BY line_id DESC) = 1
), inputs AS (
    SELECT *, line_id AS input_id, hour(obs_ts) AS hour, isodow(obs_ts) - 1 AS day_of_week,
        ${calendar_features}
    FROM (SELECT *, ${row_lags} FROM kept WINDOW series AS (PARTITION BY district ORDER BY obs_ts))
    WHERE ${is_complete}
)
SELECT district, obs_ts, pm25, prediction
FROM inputs JOIN (${tree_predictions}) USING (input_id)
WHERE model_name = 'onehot'
