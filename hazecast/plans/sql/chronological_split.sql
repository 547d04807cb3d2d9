SELECT reading_id, district, obs_ts, row_num, n_rows, split_point, split
FROM (${complete_examples})
