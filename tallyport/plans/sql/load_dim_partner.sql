-- The partner dimension after the load.
WITH lines AS {{trimmed_lines}}, codes AS (
    SELECT counterparty AS partner_code FROM lines
        WHERE regexp_full_match(counterparty, '[0-9]{1,3}')
    UNION SELECT '704' UNION SELECT '0'
), names AS (
    SELECT partner_code, first(partner_name ORDER BY period DESC NULLS LAST, line_id DESC) AS fresh
    FROM lines WHERE staging_file = 'core' AND partner_name IS NOT NULL
        AND partner_code IN (FROM codes)
    GROUP BY partner_code
)
SELECT partner_code, partner_key, coalesce(fresh, partner_name) AS partner_name, iso3, is_aggregate,
    is_home, false AS is_new
FROM dim_partner LEFT JOIN names USING (partner_code)
UNION ALL
SELECT partner_code,
    (SELECT coalesce(max(partner_key), 0) FROM dim_partner) + row_number()
        OVER (ORDER BY partner_code),
    coalesce(fresh, if(partner_code = '0', 'World', partner_code)), iso3, partner_code = '0',
    partner_code = '704', true
FROM codes
ANTI JOIN dim_partner USING (partner_code)
LEFT JOIN names USING (partner_code)
LEFT JOIN country_codes ON country_code = partner_code
