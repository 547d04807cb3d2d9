temperature, humidity, wind_speed, precipitation, pressure, pm25, pm10, no2, so2, co, o3
