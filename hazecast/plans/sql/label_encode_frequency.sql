SELECT district, n_rows, frequency_code AS district_code
FROM (${district_codes})
