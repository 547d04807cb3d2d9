isfinite(COLUMNS('^(temperature|humidity|wind_speed|precipitation|pressure|pm.*|.o2|co|o3)$'))
