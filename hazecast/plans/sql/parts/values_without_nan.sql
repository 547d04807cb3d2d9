if(isnan(temperature), NULL, temperature) AS temperature,
if(isnan(humidity), NULL, humidity) AS humidity,
if(isnan(wind_speed), NULL, wind_speed) AS wind_speed,
if(isnan(precipitation), NULL, precipitation) AS precipitation,
if(isnan(pressure), NULL, pressure) AS pressure,
if(isnan(pm25), NULL, pm25) AS pm25,
if(isnan(pm10), NULL, pm10) AS pm10,
if(isnan(no2), NULL, no2) AS no2,
if(isnan(so2), NULL, so2) AS so2,
if(isnan(co), NULL, co) AS co,
if(isnan(o3), NULL, o3) AS o3,
aqi
