-- The product dimension after the load.
WITH lines AS {{trimmed_lines}}, codes AS (
    SELECT DISTINCT code AS hs6 FROM lines WHERE regexp_full_match(code, '[0-9]{6}')
), names AS (
    SELECT hs6, first(commodity_desc ORDER BY period DESC NULLS LAST, line_id DESC) AS fresh
    FROM lines WHERE staging_file = 'core' AND commodity_desc IS NOT NULL AND hs6 IN (FROM codes)
    GROUP BY hs6
)
SELECT hs6, commodity_key, hs6[:4] AS hs4, hs6[:2] AS hs2, coalesce(fresh, name_en) AS name_en,
    commodity_group, old_hs6 IS NOT NULL AS bridge_flag, false AS is_new
FROM dim_commodity LEFT JOIN names USING (hs6)
UNION ALL
SELECT hs6,
    (SELECT coalesce(max(commodity_key), 0) FROM dim_commodity) + row_number() OVER (ORDER BY hs6),
    hs6[:4], hs6[:2], coalesce(fresh, hs6), NULL, false, true
FROM codes ANTI JOIN dim_commodity USING (hs6) LEFT JOIN names USING (hs6)
