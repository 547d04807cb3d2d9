-- From the columns "hour" and "day_of_week".
CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend,
sin(2 * pi() * hour / 24) AS hour_sin,
cos(2 * pi() * hour / 24) AS hour_cos,
sin(2 * pi() * day_of_week / 7) AS day_of_week_sin,
cos(2 * pi() * day_of_week / 7) AS day_of_week_cos
