WITH ranks AS (
    SELECT reading_id, feature,
        rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS rank
    FROM (SELECT * FROM air_readings WHERE ${is_finite}) UNPIVOT (value FOR feature IN (${measures}))
)
SELECT a.feature, count(*) AS n_rows,
    CASE WHEN min(a.rank) < max(a.rank) AND min(b.rank) < max(b.rank)
        THEN corr(a.rank, b.rank) END AS spearman
FROM ranks a JOIN ranks b USING (reading_id)
WHERE a.feature <> 'pm25' AND b.feature = 'pm25'
GROUP BY a.feature
