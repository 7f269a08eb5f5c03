-- The first three entries of each group's sorted list of products.
WITH products AS (
    SELECT calendar_year, commodity_group, hs6, name_en, sum(usd) AS total
    FROM {{official_reports}} JOIN dim_commodity USING (commodity_key)
    GROUP BY ALL
), lists AS (
    SELECT calendar_year, commodity_group, sum(total) AS group_total,
        list({'hs6': hs6, 'commodity_name': name_en, 'hs6_value_usd': total}
            ORDER BY total DESC, hs6)[:3] AS leaders
    FROM products
    GROUP BY ALL
)
SELECT * EXCLUDE (rn),
    (100 * hs6_value_usd / nullif(group_total, 0))::DECIMAL(38, 12)::DECIMAL(28, 2) AS pct_in_group,
    rn
FROM (
    SELECT calendar_year, commodity_group, unnest(leaders, recursive := true), group_total,
        generate_subscripts(leaders, 1)::INT AS rn
    FROM lists
)
