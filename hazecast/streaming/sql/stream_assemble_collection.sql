SELECT *
FROM (${feed_hours})
WHERE weather_message_id IS NOT NULL AND pollutant_message_id IS NOT NULL
