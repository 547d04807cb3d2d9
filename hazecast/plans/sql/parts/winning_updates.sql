SELECT district, obs_ts, update_id, revised_at, ${values_without_nan},
    count(DISTINCT update_id) OVER (PARTITION BY district, obs_ts) AS n_versions
FROM reading_updates
WHERE district IS NOT NULL AND obs_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY district, obs_ts ORDER BY revised_at DESC NULLS LAST, update_id DESC
) = 1
