district IS NOT NULL AND obs_ts IS NOT NULL AND aqi IS NOT NULL
AND NOT isnan(COLUMNS('^(temperature|humidity|wind_speed|precipitation|pressure|pm.*|.o2|co|o3)$'))
