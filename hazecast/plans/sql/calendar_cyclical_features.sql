SELECT reading_id, obs_ts::DATE AS obs_date, hour, day_of_week, ${rounded_calendar}
FROM (${lagged_readings})
