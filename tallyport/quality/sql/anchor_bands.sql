-- The landed World sums of 2023 against the published figures.
WITH sums AS (
    SELECT hs6, flow_code, sum(primary_value_usd) AS sum_months
    FROM {{trimmed_lines}}
    WHERE staging_file = 'core' AND partner_code = '0' AND is_month AND period[:4] = '2023'
    GROUP BY ALL
)
SELECT hs6, flow_code, value_usd AS anchor, sum_months,
    if(sum_months <> 0, abs(sum_months - anchor) / anchor, NULL) AS rel_diff,
    CASE WHEN rel_diff IS NULL THEN 'MISSING'
        WHEN 200 * abs(sum_months - anchor) <= anchor THEN 'MATCH'
        WHEN 50 * abs(sum_months - anchor) <= anchor THEN 'CLOSE' ELSE 'SOURCE_DIFF' END AS status
FROM {{latest_annual}} LEFT JOIN sums USING (hs6, flow_code)
WHERE year = 2023 AND ok AND value_usd > 0
