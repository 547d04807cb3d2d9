SELECT count(*) AS n_rows,
    count(DISTINCT district) AS n_districts,
    count(DISTINCT district) + (count(district) < count(*))::INT AS n_districts_with_null
FROM air_readings
