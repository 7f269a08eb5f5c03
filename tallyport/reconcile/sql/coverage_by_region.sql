-- Each region's and tier's cells by which sides reported them.
WITH members AS (
    SELECT vn_value, mirror_value_raw, unnest(['REGION', 'TIER']) AS breakdown,
        unnest([p.region, tier::VARCHAR]) AS member
    FROM {{best_estimate}}
    JOIN dim_partner p USING (partner_key)
    LEFT JOIN country_codes ON country_code = partner_code
)
SELECT breakdown, member, count(*) AS total_cells,
    count(vn_value + mirror_value_raw) AS both_available,
    count(*) - count(mirror_value_raw) AS vn_only, count(*) - count(vn_value) AS mirror_only,
    (100 * count(vn_value) / count(*))::DECIMAL(38, 12)::DECIMAL(5, 1) AS vn_coverage_pct
FROM members
GROUP BY ALL
