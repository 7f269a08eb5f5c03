-- Yearly concentration of each flow.
SELECT calendar_year, ['EXPORT', 'IMPORT'][flow_key] AS flow_name, hhi_index, cr4_pct,
    count(*) AS partner_count
FROM {{market_concentration}} JOIN {{partner_years}} USING (calendar_year, flow_key)
GROUP BY ALL
