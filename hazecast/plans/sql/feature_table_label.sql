SELECT reading_id, district, obs_ts, split, pm25, ${numeric_features}, ${rounded_calendar},
    frequency_code AS district_code
FROM (${complete_examples})
JOIN (${district_codes}) USING (district)
