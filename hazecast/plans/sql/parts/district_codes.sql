SELECT district, count(*) AS n_rows,
    (row_number() OVER (ORDER BY district) - 1)::INT AS alphabet_code,
    (row_number() OVER (ORDER BY count(*) DESC, district) - 1)::INT AS frequency_code
FROM (${complete_examples})
GROUP BY district
