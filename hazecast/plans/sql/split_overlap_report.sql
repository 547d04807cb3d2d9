WITH examples AS (${complete_examples}), cut_offs AS (
    SELECT district,
        count(*) FILTER (split = 'train') AS n_train,
        count(*) FILTER (split = 'test') AS n_test,
        max(obs_ts) FILTER (split = 'train') AS last_train_ts,
        min(obs_ts) FILTER (split = 'test') AS first_test_ts
    FROM examples
    GROUP BY district
)
SELECT *,
    (SELECT count(*) FROM examples WHERE split = 'train' AND obs_ts > first_test_ts) AS n_later_train
FROM cut_offs
