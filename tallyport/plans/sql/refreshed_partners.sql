-- The partner dimension after the load and the enrichment, with all its stored columns.
WITH loaded_partners AS MATERIALIZED (
    SELECT loaded.* EXCLUDE (is_new), region, sub_region, income_group,
        coalesce(has_fta, false) AS has_fta, fta_name
    FROM {{load_dim_partner}} loaded LEFT JOIN dim_partner USING (partner_key)
)
SELECT enriched.* EXCLUDE (tier, transport_route, matched), is_aggregate, is_home
FROM (WITH dim_partner AS (FROM loaded_partners) FROM {{enrich_partners}}) enriched
JOIN loaded_partners USING (partner_key)
