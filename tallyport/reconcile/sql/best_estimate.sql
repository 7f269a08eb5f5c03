-- The official figure of each cell, or else the mirror figure less freight.
WITH cells AS (
    SELECT date_key, partner_key, commodity_key,
        if(perspective_key = 1, flow_key, 3 - flow_key) AS home_flow, commodity_group, route,
        max(primary_value_usd) FILTER (perspective_key = 1) AS v,
        max(primary_value_usd) FILTER (perspective_key = 2) AS m
    FROM fact_trade
    JOIN dim_partner USING (partner_key)
    JOIN dim_commodity USING (commodity_key)
    LEFT JOIN {{shipping_routes}} USING (sub_region)
    WHERE NOT is_aggregate
    GROUP BY ALL
), factored AS (
    -- Freight in tenths of a percent and the mirror value in thousandths, to divide exactly.
    SELECT *, (m::DECIMAL(38, 3) * 1000)::HUGEINT AS units,
        coalesce((CASE if(m IS NOT NULL, commodity_group, NULL)
            WHEN 'ELECTRONICS' THEN [25, 40, 35]
            WHEN 'TEXTILES' THEN [40, 80, 70]
            WHEN 'AGRICULTURE' THEN [50, 120, 100]
            WHEN 'HEAVY' THEN [80, 180, 150]
        END)[list_position(['INTRA_ASIA', 'TRANS_PACIFIC', 'ASIA_EUROPE'], route)], 60) AS freight
    FROM cells
)
SELECT date_key, partner_key, commodity_key, home_flow AS flow_key, v AS vn_value,
    m AS mirror_value_raw, (freight * 0.1)::DECIMAL(5, 2) AS cif_fob_factor_pct,
    (sign(units) * ((2000 * abs(units) + 1000 + freight) // (2000 + 2 * freight)))::DECIMAL(28, 0)
        * 0.001 AS mirror_value_adjusted,
    coalesce(v, mirror_value_adjusted) AS best_estimate_usd,
    if(m IS NULL, 'VN_OFFICIAL_ONLY', if(v IS NULL, 'MIRROR_ESTIMATED', 'BOTH_AVAILABLE'))
        AS data_source_flag
FROM factored
