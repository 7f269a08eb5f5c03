-- Each foreign market's GDP and growth beside home's exports to it.
WITH gdp AS (
    SELECT partner_key, date_key // 100 AS calendar_year, value::DECIMAL(28, 2) AS value
    FROM fact_macro WHERE indicator_key = 1
), exports AS (
    SELECT partner_key, calendar_year, sum(usd) AS export_value_usd
    FROM {{official_reports}} WHERE flow_key = 1
    GROUP BY ALL
)
SELECT partner_key, partner_name, calendar_year, gdp.value AS gdp_usd,
    100 * (gdp.value - earlier.value) / nullif(earlier.value, 0) AS gdp_growth_pct,
    export_value_usd,
    1e6 * export_value_usd / nullif(gdp.value, 0) AS exports_per_million_gdp
FROM gdp
JOIN dim_partner USING (partner_key)
LEFT JOIN (SELECT * REPLACE (calendar_year + 1 AS calendar_year) FROM gdp) earlier
    USING (partner_key, calendar_year)
LEFT JOIN exports USING (partner_key, calendar_year)
WHERE gdp.value IS NOT NULL AND NOT is_aggregate AND NOT is_home
