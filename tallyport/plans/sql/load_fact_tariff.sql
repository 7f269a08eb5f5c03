-- The tariff fact after the load.
WITH bridged AS (
    SELECT *, (SELECT min(c.hs6) FROM dim_commodity c WHERE c.old_hs6 = s.hs6) AS successor
    FROM {{extract_tariffs}} s
    WHERE combo_type IS NOT NULL AND tariff_type IN ('MFN', 'PREF')
), incoming AS (
    SELECT year * 100 AS date_key, partner_key, commodity_key,
        if(tariff_type = 'MFN', 1, 2) AS tariff_type_key, combo_type AS combo_code,
        rate_pct AS ad_valorem_pct, min_rate, max_rate, total_lines, mfn_lines, pref_lines,
        nullif(measure, '') AS measure_label, nullif(datatype, '') AS datatype
    FROM bridged b
    JOIN dim_partner p ON p.partner_code = CASE
        WHEN NOT starts_with(combo_type, 'VN_IMPORT') THEN reporter_code
        WHEN b.partner_code = '000' THEN '0' ELSE b.partner_code END
    JOIN dim_commodity c ON c.hs6 = coalesce(successor, b.hs6)
    QUALIFY row_number() OVER (
        PARTITION BY year, partner_key, commodity_key, tariff_type, combo_type
        ORDER BY successor IS NOT NULL, nomenclature DESC, rate_pct DESC, min_rate DESC,
            max_rate DESC, total_lines DESC, mfn_lines DESC, pref_lines DESC, measure DESC,
            b.datatype DESC) = 1
)
SELECT * FROM incoming
UNION ALL BY NAME
SELECT * EXCLUDE (tariff_key) FROM fact_tariff
ANTI JOIN incoming USING (date_key, partner_key, commodity_key, tariff_type_key, combo_code)
