-- Foreign turnover by year, agreement status and flow, and at each depth above that.
SELECT if(depth > 0, calendar_year, NULL) AS calendar_year,
    if(depth > 1, if(has_fta, 'FTA', 'NON_FTA'), NULL) AS fta_status,
    if(depth > 2, flow_key, NULL) AS flow_key, sum(usd) AS total_value_usd,
    count(DISTINCT partner_key) AS partner_count, (depth < 1)::INT AS is_total_year,
    (depth < 3)::INT AS is_total_flow
FROM (SELECT *, unnest(range(4)) AS depth FROM {{official_bilateral}} WHERE NOT is_home)
GROUP BY ALL
