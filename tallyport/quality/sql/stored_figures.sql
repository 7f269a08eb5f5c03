-- Every stored figure with its source.
SELECT ['VN_REPORTED', 'PARTNER_MIRROR'][perspective_key] AS source_name, partner_key, date_key
FROM fact_trade
UNION ALL
SELECT ['TARIFF_MFN', 'TARIFF_PREF'][tariff_type_key], partner_key, date_key
FROM fact_tariff WHERE ad_valorem_pct IS NOT NULL
UNION ALL
SELECT 'MACRO', partner_key, date_key FROM fact_macro WHERE value IS NOT NULL
