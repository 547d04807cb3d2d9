-- From the columns "actual" and "error".
CASE
    WHEN count(*) < 2 THEN NULL
    WHEN min(actual) = max(actual) THEN (max(abs(error)) = 0)::DOUBLE
    ELSE 1 - avg(error * error) / var_pop(actual)
END
