SELECT reading_id,
    count(DISTINCT district) OVER ()::INT AS n_indicators,
    1 AS indicator_sum,
    (dense_rank() OVER (ORDER BY district) - 1)::INT AS hot_index,
    'District_' || district AS hot_name
FROM (${complete_examples})
