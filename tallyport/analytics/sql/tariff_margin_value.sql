-- Margins weighted by monthly imports.
SELECT calendar_year, partner_key, sum(usd) AS import_usd,
    sum(if(gap_pct IS NULL, 0, usd)) AS covered_import_usd,
    coalesce(sum(usd::DECIMAL(28, 3) * gap_pct) * 0.01, 0)::DECIMAL(28, 2) AS margin_value_usd,
    sum(usd::DECIMAL(28, 3) * gap_pct) / nullif(covered_import_usd, 0) AS weighted_margin_pct
FROM {{official_bilateral}}
LEFT JOIN {{tariff_margins}} USING (calendar_year, partner_key, commodity_key)
WHERE flow_key = 2
GROUP BY calendar_year, partner_key
