WITH examples AS (${finite_examples}),
overall AS (SELECT avg(pm25) AS prior FROM examples WHERE split = 'train')
SELECT reading_id, district, split,
    count(*) FILTER (split = 'train') OVER history AS n_history,
    (coalesce(sum(pm25) FILTER (split = 'train') OVER history, 0) + prior) / (n_history + 1)
        AS district_value
FROM examples, overall
WHERE prior IS NOT NULL
WINDOW history AS (
    PARTITION BY district ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
