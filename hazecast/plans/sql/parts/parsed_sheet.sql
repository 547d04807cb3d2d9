SELECT *, ${parsed_texts},
    obs_date + to_hours(hour) AS obs_ts,
    (isodow(obs_date) - 1)::INT AS day_of_week,
    ${calendar_features}
FROM sheet_rows
