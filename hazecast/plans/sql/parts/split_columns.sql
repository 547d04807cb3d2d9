-- The chronological split over the window named "series".
row_number() OVER series AS row_num,
count(*) OVER (PARTITION BY district) AS n_rows,
floor(n_rows * 0.7::DOUBLE)::BIGINT AS split_point,
CASE WHEN row_num <= split_point THEN 'train' ELSE 'test' END AS split
