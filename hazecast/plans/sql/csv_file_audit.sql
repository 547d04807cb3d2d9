SELECT file_name,
    CASE
        WHEN list_contains(names, 'Date (D-M-YYYY)') THEN 'spaced'
        WHEN list_contains(names, 'Date(D_M_YYYY)') THEN 'compact'
        ELSE 'unknown'
    END AS dialect,
    (15 - list_count(positions))::INT AS n_absent,
    count(*) FILTER (NOT is_header) AS n_lines,
    count(*) FILTER (NOT is_header AND fault = 'shape') AS n_bad_shape,
    count(*) FILTER (NOT is_header AND fault = 'time') AS n_bad_time,
    count(*) FILTER (NOT is_header AND fault = 'measure') AS n_bad_measure,
    count(*) FILTER (NOT is_header AND fault IS NULL) AS n_accepted
FROM (${parsed_lines})
GROUP BY ALL
