-- Home's preferential rates beside its general rate for the same year and product.
SELECT date_key // 100 AS calendar_year, p.partner_key, commodity_key, g.ad_valorem_pct AS mfn_pct,
    p.ad_valorem_pct AS pref_pct, mfn_pct - pref_pct AS gap_pct
FROM fact_tariff p JOIN fact_tariff g USING (date_key, commodity_key)
WHERE p.combo_code = 'VN_IMPORT_PREF' AND p.tariff_type_key = 2
    AND g.combo_code = 'VN_IMPORT_MFN' AND g.tariff_type_key = 1
    AND g.partner_key IN (SELECT partner_key FROM dim_partner WHERE partner_code = '0')
    AND gap_pct IS NOT NULL
