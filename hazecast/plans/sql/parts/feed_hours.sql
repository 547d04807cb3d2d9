WITH weather AS (
    SELECT * EXCLUDE (obs_ts, message_id, fetched_at),
        date_trunc('hour', obs_ts) AS hour_start, message_id AS weather_message_id
    FROM weather_feed
    WHERE district IS NOT NULL AND obs_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY district, hour_start ORDER BY fetched_at DESC, message_id DESC
    ) = 1
), pollutants AS (
    SELECT * EXCLUDE (obs_ts, message_id, fetched_at),
        date_trunc('hour', obs_ts) AS hour_start, message_id AS pollutant_message_id
    FROM pollutant_feed
    WHERE district IS NOT NULL AND obs_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY district, hour_start ORDER BY fetched_at DESC, message_id DESC
    ) = 1
)
SELECT district, hour_start AS obs_ts, weather_message_id, pollutant_message_id,
    ${values_without_nan}
FROM weather FULL JOIN pollutants USING (district, hour_start)
