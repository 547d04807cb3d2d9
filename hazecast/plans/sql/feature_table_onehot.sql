WITH lagged AS (
    SELECT *, ${row_lags}
    FROM (${parsed_sheet})
    WINDOW series AS (PARTITION BY district ORDER BY obs_ts NULLS LAST, row_id)
), examples AS (
    SELECT *, ${split_columns}
    FROM lagged
    WHERE ${is_complete}
    WINDOW series AS (PARTITION BY district ORDER BY obs_ts, row_id)
)
SELECT row_id, district, obs_ts, split, pm25, ${numeric_features}, ${rounded_calendar},
    count(DISTINCT district) OVER ()::INT AS n_indicators,
    (dense_rank() OVER (ORDER BY district) - 1)::INT AS hot_index
FROM examples
