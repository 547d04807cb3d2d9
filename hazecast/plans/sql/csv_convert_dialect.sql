SELECT district, strftime(obs_ts, '%-d/%-m/%Y') AS date_text,
    strftime(obs_ts, '%Y-%m-%d %H:%M:%S') AS time_text, ${values_without_nan}
FROM (
    SELECT * REPLACE (nullif(district, '') AS district, nullif(aqi, '') AS aqi)
    FROM (${parsed_sheet})
)
WHERE obs_ts IS NOT NULL
