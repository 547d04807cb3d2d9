SELECT reading_id, district, (dense_rank() OVER (ORDER BY district) - 1)::INT AS district_code
FROM (${complete_examples})
