-- The trade fact with its dimensions, without World.
SELECT date_key // 100 AS calendar_year, date_key % 100 AS month, date_key, partner_key,
    partner_name, region, sub_region, has_fta, fta_name, commodity_key, hs6, hs6[:4] AS hs4,
    hs6[:2] AS hs2, commodity_group, name_en AS commodity_name, flow_key,
    ['EXPORT', 'IMPORT'][flow_key] AS flow_name, primary_value_usd, net_wgt_kg, fob_value_usd,
    cif_value_usd, perspective_key
FROM fact_trade JOIN dim_partner USING (partner_key) JOIN dim_commodity USING (commodity_key)
WHERE NOT is_aggregate
