SELECT feature_a AS feature, corr,
    row_number() OVER (ORDER BY round(corr, 9) DESC NULLS LAST, feature_a)::INT AS corr_rank
FROM (${exploration_correlations})
WHERE feature_b = 'pm25'
