WITH lines AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN is_header AND starts_with(line_text, chr(65279)) THEN line_text[2:]
            ELSE line_text END || ',' AS text
    FROM csv_lines
), divided AS (
    SELECT *, CASE WHEN regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
        regexp_extract_all(text, '("([^"]|"")*"|[^",]*),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) END AS fields
    FROM lines
), headers AS (
    SELECT file_name, fields AS names, list_transform([
        ['District', 'District'],
        ['Date (D-M-YYYY)', 'Date(D_M_YYYY)'],
        ['Time (Hour of a day)', 'Time(Hour_of_a_day)'],
        ['Temperature (Celsius)', 'Temperature(Celsius)'],
        ['Humidity (%)', 'Humidity(Percentage)'],
        ['Wind Speed (KM/H)', 'WindSpeed(KM/H)'],
        ['Precipitation (Millimeters)', 'Precipitation(Millimeters)'],
        ['Atmospheric Pressure (Millibars)', 'AtmosphericPressure(Millibars)'],
        ['PM2.5 (ug/m3)', 'PM2_5(ug/m3)'],
        ['PM10 (ug/m3)', 'PM10(ug/m3)'],
        ['NO2 (ug/m3)', 'NO2(ug/m3)'],
        ['SO2 (ug/m3)', 'SO2(ug/m3)'],
        ['CO (ug/m3)', 'CO(ug/m3)'],
        ['O3 (ug/m3)', 'O3(ug/m3)'],
        ['AQI (Index/Level)', 'AQI(Index/Level)']
    ], lambda pair: least(list_position(fields, pair[1]), list_position(fields, pair[2]))) AS positions
    FROM divided
    WHERE is_header
), bound AS (
    SELECT line_id, file_name, is_header, names, positions, fields,
        list_transform(fields, lambda field:
            CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN field END
        ) AS cells,
        cells[positions[1]] AS district,
        cells[positions[2]] AS date_text,
        cells[positions[3]] AS time_text,
        cells[positions[4]] AS temperature,
        cells[positions[5]] AS humidity,
        cells[positions[6]] AS wind_speed,
        cells[positions[7]] AS precipitation,
        cells[positions[8]] AS pressure,
        cells[positions[9]] AS pm25,
        cells[positions[10]] AS pm10,
        cells[positions[11]] AS no2,
        cells[positions[12]] AS so2,
        cells[positions[13]] AS co,
        cells[positions[14]] AS o3,
        cells[positions[15]] AS aqi
    FROM divided JOIN headers USING (file_name)
    WHERE is_header OR line_text <> ''
), timed AS (
    SELECT *, ${parsed_texts},
        CASE WHEN regexp_full_match(time_text, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
            THEN try_strptime(trim(time_text, ' '), '%Y-%m-%d %H:%M:%S') END AS full_time
    FROM bound
)
SELECT line_id, file_name, is_header, names, positions, district, aqi,
    CASE WHEN obs_date IS NOT NULL THEN coalesce(full_time, obs_date + to_hours(hour)) END AS obs_ts,
    CASE
        WHEN len(fields) IS DISTINCT FROM len(names) OR fields IS NULL THEN 'shape'
        WHEN date_text IS NOT NULL AND obs_date IS NULL THEN 'time'
        WHEN time_text IS NOT NULL AND hour IS NULL AND full_time IS NULL THEN 'time'
        WHEN len(list_filter([${measures}], lambda field:
            NOT regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        )) > 0 THEN 'measure'
    END AS fault,
    try_cast(temperature AS DOUBLE) AS temperature,
    try_cast(humidity AS DOUBLE) AS humidity,
    try_cast(wind_speed AS DOUBLE) AS wind_speed,
    try_cast(precipitation AS DOUBLE) AS precipitation,
    try_cast(pressure AS DOUBLE) AS pressure,
    try_cast(pm25 AS DOUBLE) AS pm25,
    try_cast(pm10 AS DOUBLE) AS pm10,
    try_cast(no2 AS DOUBLE) AS no2,
    try_cast(so2 AS DOUBLE) AS so2,
    try_cast(co AS DOUBLE) AS co,
    try_cast(o3 AS DOUBLE) AS o3
FROM timed
