-- From the columns "date_text" and "time_text".
CASE WHEN regexp_full_match(date_text, ' *\d{1,2}/\d{1,2}/\d{4} *') AND date_text NOT LIKE '%/0000%'
    THEN try_strptime(trim(date_text, ' '), '%d/%m/%Y')::DATE END AS obs_date,
try_cast(regexp_extract(time_text, '^ *(\d{1,2})(:00){0,2} *$', 1) AS INT) AS hour
