-- The graded cells with their attributes.
SELECT date_key, partner_key, partner_name, region, sub_region, commodity_key, hs6, commodity_group,
    flow_key, ['EXPORT', 'IMPORT'][flow_key] AS flow_name, date_key // 100 AS calendar_year,
    printf('%04d-%02d', date_key // 100, date_key % 100) AS date_label, vn_value, mirror_value,
    abs_diff_usd, pct_diff_vs_vn, discrepancy_level, reconciliation_note
FROM {{reconcile_trade}}
JOIN dim_partner USING (partner_key)
JOIN dim_commodity USING (commodity_key)
