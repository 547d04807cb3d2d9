SELECT feature_a, feature_b, corr
FROM (${exploration_correlations})
