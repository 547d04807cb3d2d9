SELECT district, obs_ts, update_id, revised_at, ${measures}, aqi, n_versions
FROM (${winning_updates})
