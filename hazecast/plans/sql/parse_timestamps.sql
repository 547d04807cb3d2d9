SELECT row_id, obs_date, hour, obs_ts, day_of_week, is_weekend,
    CASE
        WHEN date_text IS NOT NULL AND obs_date IS NULL THEN 'malformed'
        WHEN time_text IS NOT NULL AND hour IS NULL THEN 'malformed'
        WHEN date_text IS NULL OR time_text IS NULL THEN 'missing'
        ELSE 'ok'
    END AS status
FROM (${parsed_sheet})
