WITH codes AS (${district_codes})
SELECT update_id, district,
    coalesce(codes.alphabet_code, (SELECT count(*) FROM codes))::INT AS alphabet_code,
    coalesce(codes.frequency_code, (SELECT count(*) FROM codes))::INT AS frequency_code,
    codes.alphabet_code AS hot_index
FROM (SELECT DISTINCT update_id, district FROM reading_updates)
LEFT JOIN codes USING (district)
