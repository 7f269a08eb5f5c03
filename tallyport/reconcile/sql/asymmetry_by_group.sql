-- The importer's markup over the exporter in two-sided cells, against the freight factor.
SELECT commodity_group, coalesce(route, 'UNKNOWN') AS transport_route, flow_key,
    count(*) AS cell_count, sum([vn_value, mirror_value_raw][flow_key]) AS exporter_usd,
    sum([mirror_value_raw, vn_value][flow_key]) AS importer_usd,
    100 * (importer_usd - exporter_usd) / nullif(exporter_usd, 0) AS markup_pct,
    max(cif_fob_factor_pct) AS freight_pct, markup_pct - freight_pct AS unexplained_pct
FROM {{best_estimate}}
JOIN dim_partner USING (partner_key)
JOIN dim_commodity USING (commodity_key)
LEFT JOIN {{shipping_routes}} USING (sub_region)
WHERE data_source_flag = 'BOTH_AVAILABLE'
GROUP BY commodity_group, route, flow_key
