-- Positive turnover with distinct counts in all eight groupings.
SELECT if(mask & 4 = 0, region, NULL) AS region,
    if(mask & 2 = 0, commodity_group, NULL) AS commodity_group,
    if(mask & 1 = 0, calendar_year, NULL) AS calendar_year, sum(usd) AS total_value_usd,
    count(DISTINCT partner_key) AS partner_count, count(DISTINCT commodity_key) AS commodity_count,
    mask::INT AS grouping_level
FROM (
    SELECT *, unnest(range(8)) AS mask
    FROM {{official_bilateral}} JOIN dim_commodity USING (commodity_key)
)
GROUP BY ALL
HAVING sum(usd) > 0
