-- Turnover per flow in four groupings.
SELECT if(gs_id = 6, partner_name, NULL) AS partner_name,
    if(gs_id = 10, commodity_group, NULL) AS commodity_group,
    if(gs_id = 12, region, NULL) AS region,
    if(gs_id < 15, calendar_year, NULL) AS calendar_year, flow_key, sum(usd) AS total_value_usd,
    gs_id
FROM (
    SELECT *, unnest([6, 10, 12, 15]) AS gs_id
    FROM {{official_bilateral}} JOIN dim_commodity USING (commodity_key)
)
GROUP BY ALL
