-- The product-years whose partners exceed World by more than 2%.
SELECT hs6, flow_code, period[:4]::INT AS year,
    sum(primary_value_usd) FILTER (partner_code = '0') AS world_usd,
    sum(primary_value_usd) - world_usd AS partners_usd, partners_usd / world_usd AS ratio
FROM {{trimmed_lines}}
WHERE staging_file = 'core' AND is_month AND flow_code IN ('X', 'M')
    AND regexp_full_match(hs6, '[0-9]{6}')
GROUP BY 1, 2, 3
HAVING world_usd > 0 AND 100 * partners_usd > 102 * world_usd
