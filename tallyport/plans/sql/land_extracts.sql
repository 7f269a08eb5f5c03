-- The size and span of each freshly extracted staging file.
SELECT staging_file, count(*) AS row_count, min(year) AS first_year, max(year) AS last_year
FROM (
    SELECT CASE kind WHEN 'vn' THEN 'core' WHEN 'vnbr' THEN 'bridge' ELSE 'mirror' END, year
    FROM {{staged_records}} WHERE is_latest
    UNION ALL SELECT 'tariff', year FROM {{extract_tariffs}}
    UNION ALL SELECT 'macro', year FROM {{extract_macro}}
) AS staged (staging_file, year)
GROUP BY staging_file
