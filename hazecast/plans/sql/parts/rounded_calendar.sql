is_weekend,
round(hour_sin, 9) + 0.0 AS hour_sin,
round(hour_cos, 9) + 0.0 AS hour_cos,
round(day_of_week_sin, 9) + 0.0 AS day_of_week_sin,
round(day_of_week_cos, 9) + 0.0 AS day_of_week_cos
