-- The cells with two or more landed lines.
SELECT if(staging_file = 'mirror', 2, 1) AS perspective_key, period, counterparty AS partner_code,
    code AS hs6, flow_code, count(*) AS line_count,
    count(DISTINCT primary_value_usd) AS value_count,
    count(DISTINCT staging_file) = 2 AS core_and_bridge
FROM {{trimmed_lines}}
WHERE period || counterparty || code || flow_code IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) >= 2
