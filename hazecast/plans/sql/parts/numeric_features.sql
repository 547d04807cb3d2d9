temperature, humidity, wind_speed, pressure, pm10, no2, so2, co, o3,
pm25_lag_1, pm25_lag_6, pm25_lag_24
