-- Partners conformed to the country table.
WITH conformed AS (
    SELECT partner_key, partner_code, partner_name, c.iso3, c.region, c.sub_region, c.income_group,
        coalesce(c.has_fta, false) AS has_fta, c.fta_name, tier, true AS matched
    FROM dim_partner JOIN country_codes c ON country_code = partner_code
    UNION ALL BY NAME
    SELECT * EXCLUDE (is_aggregate, is_home), false AS matched
    FROM dim_partner ANTI JOIN country_codes ON country_code = partner_code
)
SELECT * EXCLUDE (route, matched), coalesce(route, 'UNKNOWN') AS transport_route, matched
FROM conformed LEFT JOIN {{shipping_routes}} USING (sub_region)
