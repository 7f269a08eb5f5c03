-- The standard requests, two of them refused.
WITH trade AS (
    SELECT *, date_key // 100 AS calendar_year
    FROM fact_trade JOIN dim_partner USING (partner_key) JOIN dim_commodity USING (commodity_key)
    WHERE NOT is_aggregate
)
SELECT 'value_by_region' AS request, perspective_key, flow_key, calendar_year, region AS member,
    sum(primary_value_usd)::DECIMAL(29, 4) AS amount, NULL AS refused_by
FROM trade GROUP BY ALL
UNION ALL
SELECT 'qty_by_hs6', perspective_key, flow_key, calendar_year, hs6, sum(qty)::DECIMAL(29, 4), NULL
FROM trade GROUP BY ALL
UNION ALL
SELECT 'mfn_rate_by_group', NULL, NULL, date_key // 100, commodity_group,
    if(sum(total_lines) > 0, sum(ad_valorem_pct * total_lines) / sum(total_lines), NULL)
        ::DECIMAL(38, 12)::DECIMAL(29, 4), NULL
FROM fact_tariff JOIN dim_partner USING (partner_key) JOIN dim_commodity USING (commodity_key)
WHERE combo_code = 'VN_IMPORT_MFN' AND ad_valorem_pct IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT unnest(['qty_by_region', 'mfn_rate_by_month']), NULL, NULL, NULL, NULL, NULL,
    unnest(['R1', 'R5'])
