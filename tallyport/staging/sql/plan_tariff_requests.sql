-- Every tariff request of the product and market scope, and whether it is still to be fetched.
WITH markets AS (
    SELECT hs6, old_hs6, side,
        unnest((SELECT list(country_code) FROM country_codes WHERE tier = 1)) AS market
    FROM dim_commodity
), wanted (combo_type, reporter_code, partner_code, hs6) AS (
    SELECT 'VN_IMPORT_MFN', '704', '000', hs6 FROM dim_commodity WHERE side IN ('IMPORT', 'BOTH')
    UNION
    SELECT 'VN_IMPORT_PREF', '704', market, hs6 FROM markets WHERE side IN ('IMPORT', 'BOTH')
    UNION
    SELECT 'MKT_EXPORT_MFN', market, '000', unnest([hs6, old_hs6])
    FROM markets WHERE side IN ('EXPORT', 'BOTH')
)
SELECT wanted.*, reporter_code || '_' || partner_code || '_' || hs6 AS request,
    a.status AS last_status, coalesce(a.status NOT IN ('OK', 'NO_DATA'), true) AS pending
FROM wanted
LEFT JOIN {{latest_answers}} a
    ON a.feed = 'tariff' AND a.request = reporter_code || '_' || partner_code || '_' || hs6
WHERE hs6 IS NOT NULL
