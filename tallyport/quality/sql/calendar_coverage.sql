-- Figures per source on a calendar without holes.
WITH figures AS {{stored_figures}}, calendar AS (
    SELECT unnest(range(min(date_key) // 100 * 100, max(date_key) // 100 * 100 + 13))::INT
        AS date_key
    FROM figures
)
SELECT date_key, date_key // 100 AS calendar_year, (nullif(date_key % 100, 0) - 1) // 3
    + 1 AS quarter,
    nullif(date_key % 100, 0) AS month, if(month IS NULL, 'YEAR', 'MONTH') AS granularity,
    printf('%04d', calendar_year) || coalesce(printf('-%02d', month), '') AS date_label,
    count(*) FILTER (source_name = 'VN_REPORTED') AS official_rows,
    count(*) FILTER (source_name = 'PARTNER_MIRROR') AS mirror_rows,
    count(*) FILTER (source_name IN ('TARIFF_MFN', 'TARIFF_PREF')) AS tariff_rows,
    count(*) FILTER (source_name = 'MACRO') AS macro_rows
FROM calendar LEFT JOIN figures USING (date_key)
WHERE date_key % 100 <= 12
GROUP BY date_key
