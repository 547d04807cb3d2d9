WITH long AS (
    UNPIVOT (
        SELECT reading_id, (dense_rank() OVER (ORDER BY district) - 1)::DOUBLE AS district_code,
            ${measures}, day_of_week, is_weekend, hour, pm25_lag_1, pm25_lag_6, pm25_lag_24
        FROM (${finite_examples})
    ) ON COLUMNS(* EXCLUDE reading_id) INTO NAME feature VALUE value
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS corr
FROM long a JOIN long b USING (reading_id)
GROUP BY ALL
