-- The stored fact against annual totals and noted mirror values.
WITH anchors (check_id, check_name, expected, found, tolerance) AS (
    SELECT 'V4', a.flow_code || '/' || a.hs6, value_usd, monthly_usd,
        abs(value_usd)::DECIMAL(28, 3) * 0.0001
    FROM {{latest_annual}} a
    LEFT JOIN {{world_years}} w
        ON (w.hs6, w.year, w.flow_code = 'X') = (a.hs6, a.year, a.flow_code = 'X')
    WHERE a.year = 2023 AND ok AND value_usd IS NOT NULL
    UNION ALL
    SELECT 'V5', case_id::VARCHAR, mirror_anchor_usd,
        (SELECT arg_max(primary_value_usd, trade_key) FROM fact_trade
            WHERE perspective_key = 2 AND flow_key = if(upper(direction) = 'EXPORT', 2, 1)
                AND date_key::VARCHAR = period AND reporter_code = partner_code
                    AND hs6_reported = hs6),
        0.001
    FROM mirror_cases
    WHERE mirror_anchor_usd IS NOT NULL AND upper(direction) IN ('EXPORT', 'IMPORT')
)
SELECT check_id, check_name, expected, coalesce(found, 0) AS actual,
    if(abs(found - expected) <= tolerance, 'PASS', 'FAIL') AS result
FROM anchors
