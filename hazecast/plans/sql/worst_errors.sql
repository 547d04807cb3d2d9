SELECT model_name, district,
    row_number() OVER (
        PARTITION BY model_name, district ORDER BY abs(error) DESC, estimate_id
    )::INT AS error_rank,
    estimate_id, obs_ts, actual, estimate, error AS signed_error
FROM (${matched_estimates})
QUALIFY error_rank <= 10
