-- Turnover and partners at three geographic levels.
SELECT geo_level, if(geo_level <> 'GLOBAL', region, NULL) AS region,
    if(geo_level = 'SUB_REGION', sub_region, NULL) AS sub_region, calendar_year, flow_key,
    sum(usd) AS total_value_usd, count(DISTINCT partner_key) AS partner_count
FROM (SELECT *, unnest(['SUB_REGION', 'REGION', 'GLOBAL']) AS geo_level FROM {{official_bilateral}})
GROUP BY ALL
