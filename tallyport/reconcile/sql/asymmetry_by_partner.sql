-- Both sides' totals over the two-sided cells of the published years.
SELECT partner_name, flow_key, count(*) AS total_months_items,
    (sum(v) * 0.000001)::DECIMAL(28, 2) AS total_vn_million_usd,
    (sum(m) * 0.000001)::DECIMAL(28, 2) AS total_mirror_million_usd,
    (100 * sum(m - v) / nullif(sum(v), 0))::DECIMAL(38, 12)::DECIMAL(28, 2) AS avg_pct_diff
FROM {{bilateral_cells}}
JOIN dim_partner USING (partner_key)
JOIN dim_commodity USING (commodity_key)
WHERE v + m IS NOT NULL AND date_key // 100 BETWEEN 2015 AND 2023
GROUP BY ALL
