-- Line-weighted mean rates at three levels.
SELECT date_key // 100 AS calendar_year, if(gs_level < 3, partner_name, NULL) AS partner_name,
    if(gs_level < 3, has_fta, NULL) AS has_fta, if(gs_level < 3, fta_name, NULL) AS fta_name,
    if(gs_level = 0, commodity_group, NULL) AS commodity_group,
    ['MFN', 'PREF'][tariff_type_key] AS tariff_type,
    if(sum(total_lines) > 0, sum(ad_valorem_pct * total_lines) / sum(total_lines), NULL)
        ::DECIMAL(38, 12)::DECIMAL(18, 4) AS weighted_avg_tariff_pct,
    sum(total_lines)::BIGINT AS total_tariff_lines, gs_level
FROM (
    SELECT *, unnest([0, 1, 3]) AS gs_level
    FROM fact_tariff JOIN dim_partner USING (partner_key) JOIN dim_commodity USING (commodity_key)
    WHERE ad_valorem_pct IS NOT NULL
)
GROUP BY ALL
