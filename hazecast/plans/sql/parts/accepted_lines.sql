SELECT line_id, file_name, district, obs_ts, ${measures}, aqi
FROM (${parsed_lines})
WHERE NOT is_header AND fault IS NULL
