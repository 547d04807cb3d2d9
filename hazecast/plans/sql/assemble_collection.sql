SELECT district, obs_ts, ${measures}, aqi,
    CASE
        WHEN weather_message_id IS NULL THEN 'pollutant'
        WHEN pollutant_message_id IS NULL THEN 'weather'
        ELSE 'both'
    END AS sources
FROM (${feed_hours})
