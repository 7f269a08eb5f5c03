-- Least-squares freight factors, with test errors taken pair by pair.
WITH pairs AS (
    SELECT commodity_group, coalesce(route, 'UNKNOWN') AS transport_route, date_key // 100 AS year,
        ln(mirror_value_raw / vn_value) AS markup,
        avg(if(date_key < 202300, markup, NULL))
            OVER (PARTITION BY commodity_group, route) AS fitted
    FROM {{best_estimate}}
    JOIN dim_partner USING (partner_key)
    JOIN dim_commodity USING (commodity_key)
    LEFT JOIN {{shipping_routes}} USING (sub_region)
    WHERE flow_key = 1 AND vn_value > 0 AND mirror_value_raw > 0
)
SELECT commodity_group, transport_route, count(*) FILTER (year < 2023) AS train_cells,
    count(*) FILTER (year = 2023) AS test_cells, 100 * (exp(max(fitted)) - 1) AS factor_pct,
    sqrt(avg((markup - fitted) ^ 2) FILTER (year = 2023)) AS test_rmse,
    sqrt(avg((markup - ln(1.06)) ^ 2) FILTER (year = 2023)) AS default_rmse
FROM pairs
GROUP BY ALL
HAVING train_cells > 0
